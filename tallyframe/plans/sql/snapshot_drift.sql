-- Delivered 2018-01-01 snapshots that differ from year-end snapshot plus signed turnover of that day.
WITH p AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) AS oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM ft_posting_f WHERE (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NOT NULL), v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)),
s AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) AS on_date, account_rk, currency_rk, balance_out
  FROM ft_balance_f WHERE (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) IS NOT NULL),
opening AS (SELECT account_rk, coalesce(balance_out, 0) AS opening FROM s WHERE on_date = DATE '2017-12-31'),
t AS (SELECT on_date, account_rk, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credit_amount, 0.0 AS debet_amount FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, 0.0, coalesce(debet_amount, 0) FROM p)
  GROUP BY on_date, account_rk),
cal AS (
  SELECT account_rk, char_type FROM (
    SELECT v.account_rk, v.char_type,
           row_number() OVER (PARTITION BY v.account_rk ORDER BY v.data_actual_date DESC,
             v.account_number ASC NULLS FIRST, v.char_type ASC NULLS FIRST, v.currency_rk ASC NULLS FIRST) AS rn
    FROM v WHERE v.data_actual_date <= DATE '2018-01-01' AND DATE '2018-01-01' <= coalesce(v.data_actual_end_date, DATE '9999-12-31'))
  WHERE rn = 1),
computed AS (
  SELECT cal.account_rk,
         coalesce(o.opening, 0) + CASE cal.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END *
           coalesce((SELECT t.debet_amount - t.credit_amount FROM t WHERE t.account_rk = cal.account_rk AND t.on_date = DATE '2018-01-01'), 0)
           AS computed_balance
  FROM cal LEFT JOIN opening o ON o.account_rk = cal.account_rk)
SELECT s.account_rk, s.on_date, s.balance_out AS snapshot_balance, c.computed_balance,
       c.computed_balance - coalesce(s.balance_out, 0) AS difference
FROM s LEFT JOIN computed c ON c.account_rk = s.account_rk
WHERE s.on_date = DATE '2018-01-01'
  AND (c.computed_balance IS NULL OR round(coalesce(s.balance_out, 0), 2) <> round(c.computed_balance, 2))
