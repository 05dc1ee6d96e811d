-- Every client row copy except the first per key under the survivor order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY client_rk, effective_from_date
    ORDER BY effective_to_date ASC NULLS FIRST, client_name ASC NULLS FIRST, client_type_cd ASC NULLS FIRST,
             tax_number ASC NULLS FIRST, phone ASC NULLS FIRST) AS rn
  FROM dm_client)
WHERE rn > 1
