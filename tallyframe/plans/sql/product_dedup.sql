-- One product row per load and version: greatest name (NULL first), then earliest end date.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY load_date, product_rk, effective_from_date
    ORDER BY product_name DESC NULLS FIRST, effective_to_date ASC NULLS FIRST) AS rn
  FROM product)
WHERE rn = 1
