-- The order of day, month and year that reads the most date texts of each file.
WITH texts AS (
  SELECT 'ft_balance_f' AS table_name, trim(on_date) AS t FROM ft_balance_f
  UNION ALL SELECT 'ft_posting_f', trim(oper_date) FROM ft_posting_f
  UNION ALL SELECT 'md_account_d', unnest([trim(data_actual_date), trim(data_actual_end_date)]) FROM md_account_d
  UNION ALL SELECT 'md_exchange_rate_d', unnest([trim(data_actual_date), trim(data_actual_end_date)]) FROM md_exchange_rate_d
  UNION ALL SELECT 'md_ledger_account_s', unnest([trim(start_date), trim(end_date)]) FROM md_ledger_account_s
  UNION ALL SELECT 'md_currency_d', unnest([trim(data_actual_date), trim(data_actual_end_date)]) FROM md_currency_d),
parts AS (
  SELECT table_name, t, CASE WHEN regexp_full_match(t, '[0-9]+([.][0-9]+[.]|-[0-9]+-|/[0-9]+/)[0-9]+') THEN string_split_regex(t, '[./-]') END AS p FROM texts WHERE t <> ''),
orders AS (SELECT * FROM (VALUES ('dmy', 3, 2, 1), ('mdy', 3, 1, 2), ('ydm', 1, 3, 2), ('ymd', 1, 2, 3)) o(o, y, m, d)),
reads AS (
  SELECT table_name, o, count(*) FILTER (length(p[y]) = 4 AND length(p[m]) <= 2 AND length(p[d]) <= 2
    AND try_strptime(p[y] || '-' || p[m] || '-' || p[d], '%Y-%m-%d') IS NOT NULL) AS n, count(*) AS texts
  FROM parts, orders GROUP BY table_name, o),
best AS (SELECT *, max(n) OVER (PARTITION BY table_name) AS most FROM reads)
SELECT table_name, CASE WHEN most > 0 THEN string_agg(o, ',' ORDER BY o) END AS date_orders, most AS texts_read, any_value(texts) - most AS texts_unread
FROM best WHERE n = most GROUP BY table_name, most
