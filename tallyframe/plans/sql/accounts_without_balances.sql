-- Accounts that no balance row mentions.
SELECT a.account_rk, a.currency_cd, a.department_rk
FROM rd_account a
WHERE NOT EXISTS (SELECT 1 FROM account_balance b WHERE b.account_rk = a.account_rk)
