-- Stored products after every reload batch: per key, the last row that differs from the row before it.
WITH deduped_p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, product_rk, effective_from_date
                                 ORDER BY product_name DESC NULLS FIRST, effective_to_date ASC NULLS FIRST) AS rn
    FROM product)
  WHERE rn = 1
), sequenced_p AS (
  SELECT *, dense_rank() OVER (ORDER BY load_date) AS seq FROM deduped_p
), marked_p AS (
  SELECT *, (lag(seq) OVER k IS NULL
             OR coalesce(product_name, '') <> coalesce(lag(product_name) OVER k, '')
             OR effective_to_date IS DISTINCT FROM lag(effective_to_date) OVER k) AS is_start
  FROM sequenced_p
  WINDOW k AS (PARTITION BY product_rk, effective_from_date ORDER BY seq)
), finals_p AS (
  SELECT *, max(CASE WHEN is_start THEN seq END) OVER (PARTITION BY product_rk, effective_from_date) AS last_start
  FROM marked_p
)
SELECT product_rk, product_name, effective_from_date, effective_to_date FROM finals_p WHERE seq = last_start
