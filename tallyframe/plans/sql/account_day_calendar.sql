-- Per account and January 2018 day, the valid version with the latest start.
WITH v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL),
d AS (SELECT CAST(day AS DATE) AS on_date FROM generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY) g(day))
SELECT account_rk, on_date, account_number, char_type, currency_rk FROM (
  SELECT v.account_rk, d.on_date, v.account_number, v.char_type, v.currency_rk,
         row_number() OVER (PARTITION BY v.account_rk, d.on_date ORDER BY v.data_actual_date DESC,
           v.account_number ASC NULLS FIRST, v.char_type ASC NULLS FIRST, v.currency_rk ASC NULLS FIRST) AS rn
  FROM v JOIN d ON v.data_actual_date <= d.on_date AND d.on_date <= v.data_actual_end_date)
WHERE rn = 1
