-- Deal versions with two or more holidays and their deal row count.
SELECT h.deal_rk, h.effective_from_date, h.holiday_rows,
       (SELECT count(*) FROM deal_info d WHERE d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date) AS deal_rows
FROM (SELECT deal_rk, effective_from_date, count(*) AS holiday_rows FROM loan_holiday
      GROUP BY deal_rk, effective_from_date HAVING count(*) >= 2) h
