-- Breaks per account and month of the later day, with the summed absolute gap.
SELECT p.account_rk,
       CAST(date_trunc('month', n.effective_date) AS DATE) AS month,
       count(*) AS breaks,
       sum(abs(n.account_in_sum - p.account_out_sum)) AS total_gap
FROM account_balance p
JOIN account_balance n
  ON n.account_rk = p.account_rk AND n.effective_date = p.effective_date + 1
WHERE p.account_out_sum IS NOT NULL
  AND n.account_in_sum IS NOT NULL
  AND p.account_out_sum <> n.account_in_sum
GROUP BY p.account_rk, CAST(date_trunc('month', n.effective_date) AS DATE)
