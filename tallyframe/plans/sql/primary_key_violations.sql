-- Per table: repeated non-NULL keys and rows with a NULL key, over distinct typed rows.
WITH t_ft_balance_f AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) AS on_date, account_rk, currency_rk, balance_out FROM ft_balance_f),
t_md_account_d AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code FROM md_account_d),
t_md_exchange_rate_d AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM md_exchange_rate_d),
t_md_ledger_account_s AS (SELECT DISTINCT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account, ledger1_account_name, ledger_account, ledger_account_name, characteristic, (CASE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(start_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END) AS start_date, (CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END) AS end_date FROM md_ledger_account_s),
t_deal_info AS (SELECT DISTINCT * FROM deal_info),
t_product AS (SELECT DISTINCT * FROM product),
t_dict_currency AS (SELECT DISTINCT * FROM dict_currency),
t_account_balance AS (SELECT DISTINCT * FROM account_balance)
SELECT 'ft_balance_f' AS table_name,
       (SELECT count(*) FROM (SELECT on_date, account_rk FROM t_ft_balance_f WHERE on_date IS NOT NULL AND account_rk IS NOT NULL GROUP BY on_date, account_rk HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_ft_balance_f WHERE on_date IS NULL OR account_rk IS NULL) AS null_key_rows
UNION ALL
SELECT 'md_account_d' AS table_name,
       (SELECT count(*) FROM (SELECT data_actual_date, account_rk FROM t_md_account_d WHERE data_actual_date IS NOT NULL AND account_rk IS NOT NULL GROUP BY data_actual_date, account_rk HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_md_account_d WHERE data_actual_date IS NULL OR account_rk IS NULL) AS null_key_rows
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name,
       (SELECT count(*) FROM (SELECT data_actual_date, currency_rk FROM t_md_exchange_rate_d WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL GROUP BY data_actual_date, currency_rk HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_md_exchange_rate_d WHERE data_actual_date IS NULL OR currency_rk IS NULL) AS null_key_rows
UNION ALL
SELECT 'md_ledger_account_s' AS table_name,
       (SELECT count(*) FROM (SELECT ledger_account, start_date FROM t_md_ledger_account_s WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL GROUP BY ledger_account, start_date HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_md_ledger_account_s WHERE ledger_account IS NULL OR start_date IS NULL) AS null_key_rows
UNION ALL
SELECT 'deal_info' AS table_name,
       (SELECT count(*) FROM (SELECT load_date, deal_rk, effective_from_date FROM t_deal_info WHERE load_date IS NOT NULL AND deal_rk IS NOT NULL AND effective_from_date IS NOT NULL GROUP BY load_date, deal_rk, effective_from_date HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_deal_info WHERE load_date IS NULL OR deal_rk IS NULL OR effective_from_date IS NULL) AS null_key_rows
UNION ALL
SELECT 'product' AS table_name,
       (SELECT count(*) FROM (SELECT load_date, product_rk, effective_from_date FROM t_product WHERE load_date IS NOT NULL AND product_rk IS NOT NULL AND effective_from_date IS NOT NULL GROUP BY load_date, product_rk, effective_from_date HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_product WHERE load_date IS NULL OR product_rk IS NULL OR effective_from_date IS NULL) AS null_key_rows
UNION ALL
SELECT 'dict_currency' AS table_name,
       (SELECT count(*) FROM (SELECT currency_cd, currency_name FROM t_dict_currency WHERE currency_cd IS NOT NULL AND currency_name IS NOT NULL GROUP BY currency_cd, currency_name HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_dict_currency WHERE currency_cd IS NULL OR currency_name IS NULL) AS null_key_rows
UNION ALL
SELECT 'account_balance' AS table_name,
       (SELECT count(*) FROM (SELECT account_rk, effective_date FROM t_account_balance WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL GROUP BY account_rk, effective_date HAVING count(*) >= 2)) AS duplicate_keys,
       (SELECT count(*) FROM t_account_balance WHERE account_rk IS NULL OR effective_date IS NULL) AS null_key_rows
