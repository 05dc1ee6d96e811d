-- Closing balance per account and day from the year-end snapshot plus signed turnover.
WITH p AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) AS oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM ft_posting_f WHERE (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NOT NULL), v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)), r AS (SELECT * FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         currency_rk, reduced_cource, code_iso_num
  FROM md_exchange_rate_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)) r
  WHERE (SELECT count(*) FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         currency_rk, reduced_cource, code_iso_num
  FROM md_exchange_rate_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)) s WHERE s.currency_rk = r.currency_rk AND s.data_actual_date = r.data_actual_date) = 1),
s AS (SELECT account_rk, coalesce(balance_out, 0) AS opening FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) AS on_date, account_rk, currency_rk, balance_out
  FROM ft_balance_f WHERE (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) IS NOT NULL) WHERE on_date = DATE '2017-12-31'),
t AS (SELECT on_date, account_rk, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credit_amount, 0.0 AS debet_amount FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, 0.0, coalesce(debet_amount, 0) FROM p)
  GROUP BY on_date, account_rk),
d AS (SELECT CAST(day AS DATE) AS on_date FROM generate_series(DATE '2017-12-31', DATE '2018-01-31', INTERVAL 1 DAY) g(day)),
cal AS (
  SELECT account_rk, on_date, char_type, currency_rk FROM (
    SELECT v.account_rk, d.on_date, v.char_type, v.currency_rk,
           row_number() OVER (PARTITION BY v.account_rk, d.on_date ORDER BY v.data_actual_date DESC,
             v.account_number ASC NULLS FIRST, v.char_type ASC NULLS FIRST, v.currency_rk ASC NULLS FIRST) AS rn
    FROM v JOIN d ON v.data_actual_date <= d.on_date AND d.on_date <= coalesce(v.data_actual_end_date, DATE '9999-12-31'))
  WHERE rn = 1),
rate AS (
  SELECT c.currency_rk, d.on_date,
         coalesce((SELECT r.reduced_cource FROM r WHERE r.currency_rk = c.currency_rk AND r.data_actual_date <= d.on_date
            AND d.on_date <= coalesce(r.data_actual_end_date, DATE '9999-12-31') ORDER BY r.data_actual_date DESC LIMIT 1), 1.0) AS rate
  FROM (SELECT DISTINCT currency_rk FROM cal) c, d)
SELECT cal.on_date, cal.account_rk, cal.char_type, cal.currency_rk,
       coalesce(s.opening, 0) + CASE cal.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END *
         coalesce((SELECT sum(t.debet_amount - t.credit_amount) FROM t WHERE t.account_rk = cal.account_rk
                   AND t.on_date > DATE '2017-12-31' AND t.on_date <= cal.on_date), 0) AS balance_out,
       coalesce(s.opening, 0) * coalesce((SELECT rate FROM rate WHERE rate.currency_rk IS NOT DISTINCT FROM cal.currency_rk AND rate.on_date = DATE '2017-12-31'), 1.0)
       + CASE cal.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END *
         coalesce((SELECT sum((t.debet_amount - t.credit_amount) * coalesce(rate.rate, 1.0)) FROM t
                   LEFT JOIN rate ON rate.currency_rk IS NOT DISTINCT FROM cal.currency_rk AND rate.on_date = t.on_date
                   WHERE t.account_rk = cal.account_rk AND t.on_date > DATE '2017-12-31' AND t.on_date <= cal.on_date), 0) AS balance_out_base
FROM cal LEFT JOIN s ON s.account_rk = cal.account_rk
