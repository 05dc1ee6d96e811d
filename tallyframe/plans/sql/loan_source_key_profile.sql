-- Rows, distinct keys and distinct rows per table and load.
SELECT 'deal_info' AS table_name, load_date, count(*) AS row_count,
       count(DISTINCT (deal_rk, effective_from_date)) AS distinct_keys,
       count(DISTINCT deal_info) AS distinct_rows
FROM deal_info GROUP BY load_date
UNION ALL
SELECT 'product', load_date, count(*), count(DISTINCT (product_rk, effective_from_date)), count(DISTINCT product)
FROM product GROUP BY load_date
UNION ALL
SELECT 'dm_client', NULL::DATE, count(*), count(DISTINCT (client_rk, effective_from_date)), count(DISTINCT dm_client)
FROM dm_client
