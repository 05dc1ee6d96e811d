-- Accounts whose code matches no dictionary code; NULL codes match nothing.
SELECT a.account_rk, a.currency_cd, a.department_rk
FROM rd_account a
WHERE NOT EXISTS (SELECT 1 FROM dict_currency d WHERE d.currency_cd = a.currency_cd)
