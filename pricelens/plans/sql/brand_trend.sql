SELECT snapshot_date, source_sort,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS DOUBLE) AS avg_price,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
       products_listed,
       CAST(sign(vs) * ((2 * abs(vs) + vn) // (2 * vn)) AS DOUBLE) AS avg_inventory
FROM (
  SELECT snapshot_date, source_sort,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         sum(price) AS ps, nullif(count(price), 0) AS pn,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         count(DISTINCT product_id) AS products_listed,
         sum(inventory) AS vs, nullif(count(inventory), 0) AS vn
  FROM products WHERE brand = 'Vellmora'
  GROUP BY snapshot_date, source_sort
) t
ORDER BY snapshot_date, source_sort
