-- Each closing set to the next day's opening where both are known and differ.
SELECT b.account_rk,
       b.effective_date,
       b.account_in_sum,
       CASE WHEN n.account_in_sum IS NOT NULL AND b.account_out_sum IS NOT NULL
                 AND n.account_in_sum <> b.account_out_sum
            THEN n.account_in_sum ELSE b.account_out_sum END AS account_out_sum
FROM account_balance b
LEFT JOIN (SELECT DISTINCT account_rk, effective_date, account_in_sum FROM account_balance) n
  ON n.account_rk = b.account_rk AND n.effective_date = b.effective_date + 1
