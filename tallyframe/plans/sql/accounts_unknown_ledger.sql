-- Accounts whose first five number characters name no ledger account.
SELECT DISTINCT account_rk, substr(account_number, 1, 5) AS ledger_prefix
FROM md_account_d a
WHERE NOT EXISTS (SELECT 1 FROM md_ledger_account_s l WHERE CAST(l.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5))
