-- Posting legs with no account version valid on the posting date, per date, side and account.
WITH p AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) AS oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM ft_posting_f WHERE (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NOT NULL), v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)),
legs AS (
  SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk FROM p
  UNION ALL
  SELECT oper_date, 'debet', debet_account_rk FROM p
)
SELECT oper_date, side, account_rk, count(*) AS postings
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.account_rk = l.account_rk AND v.data_actual_date <= l.oper_date
                  AND l.oper_date <= coalesce(v.data_actual_end_date, DATE '9999-12-31'))
GROUP BY oper_date, side, account_rk
