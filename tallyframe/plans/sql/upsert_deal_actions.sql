-- Keys per action of the deal reload.
WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, deal_rk, effective_from_date ORDER BY deal_start_date DESC NULLS FIRST, deal_num ASC NULLS FIRST, deal_name ASC NULLS FIRST, deal_sum ASC NULLS FIRST, client_rk ASC NULLS FIRST, account_rk ASC NULLS FIRST, agreement_rk ASC NULLS FIRST, department_rk ASC NULLS FIRST, product_rk ASC NULLS FIRST, deal_type_cd ASC NULLS FIRST, effective_to_date ASC NULLS FIRST) AS rn
    FROM deal_info)
  WHERE rn = 1
), sequenced AS (
  SELECT *, dense_rank() OVER (ORDER BY load_date) AS seq FROM deduped
), with_prev AS (
  SELECT *, lag(seq) OVER k AS p_seq, lag(deal_num) OVER k AS p_deal_num, lag(deal_name) OVER k AS p_deal_name, lag(deal_sum) OVER k AS p_deal_sum, lag(client_rk) OVER k AS p_client_rk, lag(account_rk) OVER k AS p_account_rk, lag(agreement_rk) OVER k AS p_agreement_rk, lag(deal_start_date) OVER k AS p_deal_start_date, lag(department_rk) OVER k AS p_department_rk, lag(product_rk) OVER k AS p_product_rk, lag(deal_type_cd) OVER k AS p_deal_type_cd, lag(effective_to_date) OVER k AS p_effective_to_date
  FROM sequenced
  WINDOW k AS (PARTITION BY deal_rk, effective_from_date ORDER BY seq)
), marked AS (
  SELECT *, (p_seq IS NULL OR coalesce(deal_num, '') <> coalesce(p_deal_num, '') OR coalesce(deal_name, '') <> coalesce(p_deal_name, '') OR coalesce(deal_sum, 0) <> coalesce(p_deal_sum, 0) OR coalesce(client_rk, 0) <> coalesce(p_client_rk, 0) OR coalesce(account_rk, 0) <> coalesce(p_account_rk, 0) OR coalesce(agreement_rk, 0) <> coalesce(p_agreement_rk, 0) OR deal_start_date IS DISTINCT FROM p_deal_start_date OR coalesce(department_rk, 0) <> coalesce(p_department_rk, 0) OR coalesce(product_rk, 0) <> coalesce(p_product_rk, 0) OR coalesce(deal_type_cd, '') <> coalesce(p_deal_type_cd, '') OR effective_to_date IS DISTINCT FROM p_effective_to_date) AS is_start FROM with_prev
), per_key AS (
  SELECT bool_or(seq = 1) AS stored, bool_or(seq > 1) AS batched, bool_or(seq > 1 AND is_start) AS changed
  FROM marked GROUP BY deal_rk, effective_from_date
)
SELECT 'inserted' AS action, count(*) FILTER (WHERE NOT stored) AS key_count FROM per_key
UNION ALL SELECT 'updated', count(*) FILTER (WHERE stored AND changed) FROM per_key
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE stored AND batched AND NOT changed) FROM per_key
UNION ALL SELECT 'retained', count(*) FILTER (WHERE stored AND NOT batched) FROM per_key
