SELECT brand, products_tracked,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
       unique_prices_seen,
       CAST(dr AS DOUBLE) / 10 AS discount_range,
       price_range_abs
FROM (
  SELECT brand, count(DISTINCT product_id) AS products_tracked,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         count(DISTINCT price) AS unique_prices_seen,
         max(CAST(round(discount_pct * 10) AS BIGINT)) - min(CAST(round(discount_pct * 10) AS BIGINT)) AS dr,
         max(price) - min(price) AS price_range_abs
  FROM products GROUP BY brand
  HAVING count(DISTINCT product_id) >= 5
) t
ORDER BY avg_discount DESC NULLS LAST, brand NULLS LAST
