-- Balance mart over balances whose openings were set to the previous closing.
WITH repaired AS (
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
SELECT a.account_rk,
       COALESCE(d.currency_name, '-1') AS currency_name,
       a.department_rk,
       r.effective_date,
       r.account_in_sum,
       r.account_out_sum
FROM rd_account a
LEFT JOIN dict_currency d ON d.currency_cd = a.currency_cd
LEFT JOIN repaired r ON r.account_rk = a.account_rk
