-- Deal versions none of whose rows names a product with a version starting that day.
SELECT effective_from_date, count(*) AS deal_versions
FROM (SELECT DISTINCT deal_rk, effective_from_date FROM deal_info) v
WHERE NOT EXISTS (
  SELECT 1 FROM deal_info d JOIN product p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
  WHERE d.deal_rk = v.deal_rk AND d.effective_from_date = v.effective_from_date)
GROUP BY effective_from_date
