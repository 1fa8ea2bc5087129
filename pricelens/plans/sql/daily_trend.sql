SELECT snapshot_date, source_sort, products_listed,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 10) // (2 * rn * 10)) AS DOUBLE) / 1000 AS avg_rating,
       CAST(sign(vs) * ((2 * abs(vs) + vn) // (2 * vn)) AS DOUBLE) AS avg_inventory
FROM (
  SELECT snapshot_date, source_sort, count(DISTINCT product_id) AS products_listed,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         sum(inventory) AS vs, nullif(count(inventory), 0) AS vn
  FROM products GROUP BY snapshot_date, source_sort
) t
ORDER BY snapshot_date, source_sort
