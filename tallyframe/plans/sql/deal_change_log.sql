-- Fields changed and versions added between the stored deals and those after the reload.
WITH before AS (SELECT * EXCLUDE load_date FROM ({{deal_dedup}}) WHERE load_date = (SELECT min(load_date) FROM deal_info)),
after AS ({{upsert_deals}}),
shown AS (
  SELECT k.deal_rk, k.effective_from_date, b.deal_rk IS NULL AS added, unnest([
    {'c': 'deal_num', 'o': b.deal_num, 'n': a.deal_num, 'd': b.deal_num IS DISTINCT FROM a.deal_num},
    {'c': 'deal_name', 'o': b.deal_name, 'n': a.deal_name, 'd': b.deal_name IS DISTINCT FROM a.deal_name},
    {'c': 'deal_sum', 'o': b.deal_sum::DECIMAL(38,2)::VARCHAR, 'n': a.deal_sum::DECIMAL(38,2)::VARCHAR, 'd': b.deal_sum IS DISTINCT FROM a.deal_sum},
    {'c': 'client_rk', 'o': b.client_rk::VARCHAR, 'n': a.client_rk::VARCHAR, 'd': b.client_rk IS DISTINCT FROM a.client_rk},
    {'c': 'account_rk', 'o': b.account_rk::VARCHAR, 'n': a.account_rk::VARCHAR, 'd': b.account_rk IS DISTINCT FROM a.account_rk},
    {'c': 'agreement_rk', 'o': b.agreement_rk::VARCHAR, 'n': a.agreement_rk::VARCHAR, 'd': b.agreement_rk IS DISTINCT FROM a.agreement_rk},
    {'c': 'deal_start_date', 'o': b.deal_start_date::VARCHAR, 'n': a.deal_start_date::VARCHAR, 'd': b.deal_start_date IS DISTINCT FROM a.deal_start_date},
    {'c': 'department_rk', 'o': b.department_rk::VARCHAR, 'n': a.department_rk::VARCHAR, 'd': b.department_rk IS DISTINCT FROM a.department_rk},
    {'c': 'product_rk', 'o': b.product_rk::VARCHAR, 'n': a.product_rk::VARCHAR, 'd': b.product_rk IS DISTINCT FROM a.product_rk},
    {'c': 'deal_type_cd', 'o': b.deal_type_cd, 'n': a.deal_type_cd, 'd': b.deal_type_cd IS DISTINCT FROM a.deal_type_cd},
    {'c': 'effective_to_date', 'o': b.effective_to_date::VARCHAR, 'n': a.effective_to_date::VARCHAR, 'd': b.effective_to_date IS DISTINCT FROM a.effective_to_date}]) AS x
  FROM after k JOIN after a ON a.deal_rk = k.deal_rk AND a.effective_from_date = k.effective_from_date
  LEFT JOIN before b ON b.deal_rk = k.deal_rk AND b.effective_from_date = k.effective_from_date)
SELECT DISTINCT deal_rk, effective_from_date, 'added' AS change, NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value FROM shown WHERE added
UNION ALL
SELECT deal_rk, effective_from_date, 'changed', x.c, x.o, x.n FROM shown WHERE NOT added AND x.d
