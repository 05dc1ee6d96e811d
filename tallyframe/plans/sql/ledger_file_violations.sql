-- Violations per table, column and rule; rules with none left out.
SELECT * FROM (
SELECT 'ft_balance_f' AS table_name, 'on_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (on_date IS NULL OR trim(on_date) = '') AND (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM ft_balance_f
UNION ALL
SELECT 'ft_balance_f', 'on_date', 'null', count(*) FILTER (WHERE (on_date IS NULL OR trim(on_date) = '')) FROM ft_balance_f
UNION ALL
SELECT 'ft_balance_f', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM ft_balance_f
UNION ALL
SELECT 'ft_posting_f' AS table_name, 'oper_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (oper_date IS NULL OR trim(oper_date) = '') AND (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM ft_posting_f
UNION ALL
SELECT 'ft_posting_f', 'oper_date', 'null', count(*) FILTER (WHERE (oper_date IS NULL OR trim(oper_date) = '')) FROM ft_posting_f
UNION ALL
SELECT 'ft_posting_f', 'credit_account_rk', 'null', count(*) FILTER (WHERE credit_account_rk IS NULL) FROM ft_posting_f
UNION ALL
SELECT 'ft_posting_f', 'debet_account_rk', 'null', count(*) FILTER (WHERE debet_account_rk IS NULL) FROM ft_posting_f
UNION ALL
SELECT 'md_account_d' AS table_name, 'data_actual_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (data_actual_date IS NULL OR trim(data_actual_date) = '') AND (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'data_actual_date', 'null', count(*) FILTER (WHERE (data_actual_date IS NULL OR trim(data_actual_date) = '')) FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'data_actual_end_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') AND (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'data_actual_end_date', 'null', count(*) FILTER (WHERE (data_actual_end_date IS NULL OR trim(data_actual_end_date) = '')) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'account_number', 'null', count(*) FILTER (WHERE account_number IS NULL) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'account_number', 'length', count(*) FILTER (WHERE length(account_number) > 20) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'char_type', 'null', count(*) FILTER (WHERE char_type IS NULL) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'char_type', 'length', count(*) FILTER (WHERE length(char_type) > 1) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'currency_code', 'null', count(*) FILTER (WHERE currency_code IS NULL) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'currency_code', 'length', count(*) FILTER (WHERE length(currency_code) > 3) FROM md_account_d
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name, 'data_actual_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (data_actual_date IS NULL OR trim(data_actual_date) = '') AND (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d', 'data_actual_date', 'null', count(*) FILTER (WHERE (data_actual_date IS NULL OR trim(data_actual_date) = '')) FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name, 'data_actual_end_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') AND (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d', 'code_iso_num', 'length', count(*) FILTER (WHERE length(code_iso_num) > 3) FROM md_exchange_rate_d
UNION ALL
SELECT 'md_ledger_account_s', 'chapter', 'length', count(*) FILTER (WHERE length(chapter) > 1) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'chapter_name', 'length', count(*) FILTER (WHERE length(chapter_name) > 16) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'section_name', 'length', count(*) FILTER (WHERE length(section_name) > 22) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'subsection_name', 'length', count(*) FILTER (WHERE length(subsection_name) > 21) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'ledger1_account_name', 'length', count(*) FILTER (WHERE length(ledger1_account_name) > 47) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'ledger_account', 'null', count(*) FILTER (WHERE ledger_account IS NULL) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'ledger_account_name', 'length', count(*) FILTER (WHERE length(ledger_account_name) > 153) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'characteristic', 'length', count(*) FILTER (WHERE length(characteristic) > 1) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s' AS table_name, 'start_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (start_date IS NULL OR trim(start_date) = '') AND (CASE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(start_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'start_date', 'null', count(*) FILTER (WHERE (start_date IS NULL OR trim(start_date) = '')) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s' AS table_name, 'end_date' AS column_name, 'date' AS rule, count(*) FILTER (WHERE NOT (end_date IS NULL OR trim(end_date) = '') AND (CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END) IS NULL) AS violations FROM md_ledger_account_s
) WHERE violations > 0
