-- Daily turnover per account, and in local currency at the rate valid that day.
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
t AS (SELECT on_date, account_rk, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credit_amount, 0.0 AS debet_amount FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, 0.0, coalesce(debet_amount, 0) FROM p)
  GROUP BY on_date, account_rk),
tc AS (
  SELECT t.*, (SELECT v.currency_rk FROM v WHERE v.account_rk = t.account_rk AND v.data_actual_date <= t.on_date
                 AND t.on_date <= coalesce(v.data_actual_end_date, DATE '9999-12-31')
               ORDER BY v.data_actual_date DESC, v.currency_rk LIMIT 1) AS currency_rk
  FROM t),
tr AS (
  SELECT tc.*, coalesce((SELECT r.reduced_cource FROM r WHERE r.currency_rk = tc.currency_rk AND r.data_actual_date <= tc.on_date
                 AND tc.on_date <= coalesce(r.data_actual_end_date, DATE '9999-12-31')
               ORDER BY r.data_actual_date DESC LIMIT 1), 1.0) AS rate
  FROM tc)
SELECT on_date, account_rk, credit_amount, debet_amount, credit_amount * rate AS credit_amount_base, debet_amount * rate AS debet_amount_base
FROM tr
