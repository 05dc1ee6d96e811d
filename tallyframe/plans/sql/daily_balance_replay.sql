-- Closing balances replayed day by day with a recursive query; days without a valid version leave their turnover to the next one.
WITH RECURSIVE p AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) AS oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM ft_posting_f WHERE (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NOT NULL), v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL),
s AS (SELECT account_rk, coalesce(balance_out, 0) AS opening FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) AS on_date, account_rk, currency_rk, balance_out
  FROM ft_balance_f WHERE (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) IS NOT NULL) WHERE on_date = DATE '2017-12-31'),
t AS (SELECT on_date, account_rk, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credit_amount, 0.0 AS debet_amount FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, 0.0, coalesce(debet_amount, 0) FROM p)
  GROUP BY on_date, account_rk),
d AS (SELECT CAST(day AS DATE) AS on_date FROM generate_series(DATE '2017-12-31', DATE '2018-01-31', INTERVAL 1 DAY) g(day)),
cal AS (
  SELECT account_rk, on_date, char_type FROM (
    SELECT v.account_rk, d.on_date, v.char_type,
           row_number() OVER (PARTITION BY v.account_rk, d.on_date ORDER BY v.data_actual_date DESC,
             v.account_number ASC NULLS FIRST, v.char_type ASC NULLS FIRST, v.currency_rk ASC NULLS FIRST) AS rn
    FROM v JOIN d ON v.data_actual_date <= d.on_date AND d.on_date <= v.data_actual_end_date)
  WHERE rn = 1),
acc AS (SELECT DISTINCT account_rk FROM cal),
b(account_rk, on_date, balance, waiting) AS (
  SELECT acc.account_rk, DATE '2017-12-31', coalesce(s.opening, 0.0)::DOUBLE, 0.0::DOUBLE FROM acc LEFT JOIN s ON s.account_rk = acc.account_rk
  UNION ALL
  SELECT b.account_rk, CAST(b.on_date + 1 AS DATE),
         CASE WHEN c.account_rk IS NULL THEN b.balance
              ELSE b.balance + CASE c.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END *
                (b.waiting + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)) END,
         CASE WHEN c.account_rk IS NULL THEN b.waiting + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) ELSE 0 END
  FROM b
  LEFT JOIN cal c ON c.account_rk = b.account_rk AND c.on_date = b.on_date + 1
  LEFT JOIN t ON t.account_rk = b.account_rk AND t.on_date = b.on_date + 1
  WHERE b.on_date < DATE '2018-01-31')
SELECT cal.on_date, cal.account_rk, cal.char_type, b.balance AS balance_out
FROM cal JOIN b ON b.account_rk = cal.account_rk AND b.on_date = cal.on_date
