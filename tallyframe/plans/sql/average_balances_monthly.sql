-- Average daily balances from one row per account and day, each day taking the last known balance.
WITH daily AS (SELECT account_rk, effective_date, max(account_out_sum) AS balance FROM account_balance WHERE account_out_sum IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(generate_series(date_trunc('month', min(effective_date)), last_day(max(effective_date)), INTERVAL 1 DAY))::DATE AS day FROM account_balance),
accounts AS (SELECT DISTINCT account_rk FROM daily),
filled AS (
  SELECT a.account_rk, day, balance FROM (SELECT * FROM accounts, days) a ASOF JOIN daily d ON d.account_rk = a.account_rk AND a.day >= d.effective_date)
SELECT date_trunc('month', day)::DATE AS month_start, department_rk, currency_cd, count(DISTINCT f.account_rk) AS accounts,
       sum(balance)::DOUBLE / day(last_day(min(day))) AS average_balance
FROM filled f LEFT JOIN rd_account r ON r.account_rk = f.account_rk GROUP BY ALL
