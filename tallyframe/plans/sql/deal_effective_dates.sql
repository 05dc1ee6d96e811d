-- Rows and distinct deals per deal effective date.
SELECT effective_from_date, count(*) AS row_count, count(DISTINCT deal_rk) AS deal_count
FROM deal_info GROUP BY effective_from_date
