-- Versions that later loads bring and the earliest load lacks, per effective date.
WITH d AS (SELECT DISTINCT deal_rk AS k, effective_from_date, load_date = (SELECT min(load_date) FROM deal_info) AS stored FROM deal_info),
     p AS (SELECT DISTINCT product_rk AS k, effective_from_date, load_date = (SELECT min(load_date) FROM product) AS stored FROM product)
SELECT 'deal_info' AS table_name, effective_from_date, count(DISTINCT (k, effective_from_date)) AS missing_versions
FROM d r WHERE NOT stored AND NOT EXISTS (SELECT 1 FROM d s WHERE s.stored AND s.k = r.k AND s.effective_from_date = r.effective_from_date)
GROUP BY effective_from_date
UNION ALL
SELECT 'product', effective_from_date, count(DISTINCT (k, effective_from_date))
FROM p r WHERE NOT stored AND NOT EXISTS (SELECT 1 FROM p s WHERE s.stored AND s.k = r.k AND s.effective_from_date = r.effective_from_date)
GROUP BY effective_from_date
