-- Opening repair, then closing repair on its result.
WITH first_pass AS (
  SELECT b.account_rk,
         b.effective_date,
         CASE WHEN p.account_out_sum IS NOT NULL AND b.account_in_sum IS NOT NULL
                   AND p.account_out_sum <> b.account_in_sum
              THEN p.account_out_sum ELSE b.account_in_sum END AS account_in_sum,
         b.account_out_sum
  FROM account_balance b
  LEFT JOIN (SELECT DISTINCT account_rk, effective_date, account_out_sum FROM account_balance) p
    ON p.account_rk = b.account_rk AND p.effective_date + 1 = b.effective_date
)
SELECT b.account_rk,
       b.effective_date,
       b.account_in_sum,
       CASE WHEN n.account_in_sum IS NOT NULL AND b.account_out_sum IS NOT NULL
                 AND n.account_in_sum <> b.account_out_sum
            THEN n.account_in_sum ELSE b.account_out_sum END AS account_out_sum
FROM first_pass b
LEFT JOIN (SELECT DISTINCT account_rk, effective_date, account_in_sum FROM first_pass) n
  ON n.account_rk = b.account_rk AND n.effective_date = b.effective_date + 1
