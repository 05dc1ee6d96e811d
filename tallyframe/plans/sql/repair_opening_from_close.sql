-- Each opening set to the previous day's closing where both are known and differ.
SELECT b.account_rk,
       b.effective_date,
       CASE WHEN p.account_out_sum IS NOT NULL AND b.account_in_sum IS NOT NULL
                 AND p.account_out_sum <> b.account_in_sum
            THEN p.account_out_sum ELSE b.account_in_sum END AS account_in_sum,
       b.account_out_sum
FROM account_balance b
LEFT JOIN (SELECT DISTINCT account_rk, effective_date, account_out_sum FROM account_balance) p
  ON p.account_rk = b.account_rk AND p.effective_date + 1 = b.effective_date
