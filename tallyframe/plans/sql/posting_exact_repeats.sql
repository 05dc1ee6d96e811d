-- Distinct posting rows present two or more times, compared as given.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM ft_posting_f
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING count(*) >= 2
