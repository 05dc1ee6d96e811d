-- One deal row per load and version: latest start date (NULL first), then the rest ascending.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY load_date, deal_rk, effective_from_date
    ORDER BY deal_start_date DESC NULLS FIRST, deal_num ASC NULLS FIRST, deal_name ASC NULLS FIRST,
             deal_sum ASC NULLS FIRST, client_rk ASC NULLS FIRST, account_rk ASC NULLS FIRST,
             agreement_rk ASC NULLS FIRST, department_rk ASC NULLS FIRST, product_rk ASC NULLS FIRST,
             deal_type_cd ASC NULLS FIRST, effective_to_date ASC NULLS FIRST) AS rn
  FROM deal_info)
WHERE rn = 1
