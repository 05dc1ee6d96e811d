-- January's postings with the ledger account and rate of both sides, summed per pair of ledger accounts.
WITH postings AS (SELECT * FROM ({{replace_postings}}) WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'),
days AS ({{account_day_calendar}}), rates AS ({{rate_calendar}}),
accounts AS (
  SELECT d.account_rk, d.on_date, d.account_number[:5] AS ledger, coalesce(r.reduced_cource, 1) AS rate
  FROM days d LEFT JOIN rates r ON r.currency_rk = d.currency_rk AND r.on_date = d.on_date)
SELECT d.ledger AS debet_ledger, c.ledger AS credit_ledger, count(*) AS postings,
       sum(coalesce(debet_amount, 0) * coalesce(d.rate, 1)) AS debet_amount_base, sum(coalesce(credit_amount, 0) * coalesce(c.rate, 1)) AS credit_amount_base
FROM postings p
LEFT JOIN accounts d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN accounts c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
GROUP BY ALL
