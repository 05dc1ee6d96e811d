-- Gain or loss in local currency that each day's rate changes bring to the balances of the day before.
WITH balances AS (
{{account_balance_daily}}
), rates AS (
{{rate_calendar}}
), known AS (
  SELECT r.currency_rk, r.on_date,
         (SELECT e.reduced_cource FROM rates e WHERE e.currency_rk = r.currency_rk AND e.on_date <= r.on_date
            AND e.reduced_cource IS NOT NULL ORDER BY e.on_date DESC LIMIT 1) AS rate
  FROM rates r
), positions AS (
  SELECT on_date, currency_rk, sum(CASE char_type WHEN 'А' THEN balance_out WHEN 'П' THEN -balance_out END) AS position
  FROM balances GROUP BY on_date, currency_rk
)
SELECT t.on_date, t.currency_rk, coalesce(p.position, 0) AS position, t.rate - y.rate AS rate_change,
       coalesce(p.position, 0) * (t.rate - y.rate) AS revaluation
FROM known t JOIN known y ON y.currency_rk = t.currency_rk AND y.on_date = t.on_date - 1
LEFT JOIN positions p ON p.currency_rk = t.currency_rk AND p.on_date = y.on_date
WHERE t.rate IS NOT NULL AND y.rate IS NOT NULL
