-- Deals and their sums per department at each month's end of 2023, and those on a repayment holiday.
WITH deals AS (
{{upsert_deals}}
), ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) g(m)
), held AS (
  SELECT e.month_end, arg_max(struct_pack(department_rk := d.department_rk, deal_sum := d.deal_sum), d.effective_from_date) AS v,
         EXISTS (SELECT 1 FROM loan_holiday h WHERE h.deal_rk = d.deal_rk AND h.loan_holiday_start_date <= e.month_end
           AND e.month_end <= coalesce(h.loan_holiday_fact_finish_date, h.loan_holiday_finish_date, DATE '9999-12-31')) AS on_holiday
  FROM deals d JOIN ends e ON d.effective_from_date <= e.month_end AND e.month_end <= coalesce(d.effective_to_date, DATE '9999-12-31')
  GROUP BY e.month_end, d.deal_rk
)
SELECT month_end, v.department_rk AS department_rk, count(*) AS deals, coalesce(sum(v.deal_sum), 0) AS deal_sum,
       count(*) FILTER (on_holiday) AS holiday_deals, coalesce(sum(v.deal_sum) FILTER (on_holiday), 0) AS holiday_sum
FROM held GROUP BY month_end, v.department_rk
