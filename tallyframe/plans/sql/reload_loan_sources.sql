-- Loan-holiday mart rebuilt from deals and products merged with every reload batch.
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
), finals AS (
  SELECT *, max(CASE WHEN is_start THEN seq END) OVER (PARTITION BY deal_rk, effective_from_date) AS last_start
  FROM marked
), d AS (SELECT deal_rk, deal_num, deal_name, deal_sum, client_rk, account_rk, agreement_rk, deal_start_date, department_rk, product_rk, deal_type_cd, effective_from_date, effective_to_date FROM finals WHERE seq = last_start),
deduped_p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, product_rk, effective_from_date
                                 ORDER BY product_name DESC NULLS FIRST, effective_to_date ASC NULLS FIRST) AS rn
    FROM product)
  WHERE rn = 1
), sequenced_p AS (
  SELECT *, dense_rank() OVER (ORDER BY load_date) AS seq FROM deduped_p
), marked_p AS (
  SELECT *, (lag(seq) OVER k IS NULL
             OR coalesce(product_name, '') <> coalesce(lag(product_name) OVER k, '')
             OR effective_to_date IS DISTINCT FROM lag(effective_to_date) OVER k) AS is_start
  FROM sequenced_p
  WINDOW k AS (PARTITION BY product_rk, effective_from_date ORDER BY seq)
), finals_p AS (
  SELECT *, max(CASE WHEN is_start THEN seq END) OVER (PARTITION BY product_rk, effective_from_date) AS last_start
  FROM marked_p
),
p AS (SELECT product_rk, product_name, effective_from_date, effective_to_date FROM finals_p WHERE seq = last_start)
SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.account_rk, d.client_rk,
       d.department_rk, d.product_rk, p.product_name, d.deal_type_cd, d.deal_start_date, d.deal_name,
       d.deal_num AS deal_number, d.deal_sum, h.loan_holiday_type_cd, h.loan_holiday_start_date,
       h.loan_holiday_finish_date, h.loan_holiday_fact_finish_date, h.loan_holiday_finish_flg,
       h.loan_holiday_last_possible_date
FROM d
LEFT JOIN loan_holiday h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
LEFT JOIN p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
