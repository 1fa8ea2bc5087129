SELECT brand,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
       CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) AS avg_reviews,
       product_count
FROM (
  SELECT brand, count(DISTINCT product_id) AS product_count,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         sum(rating_count) AS cs, nullif(count(rating_count), 0) AS cn
  FROM products GROUP BY brand
  HAVING count(DISTINCT product_id) >= 5 AND count(CASE WHEN rating > 0 THEN 1 END) > 0
) t
ORDER BY avg_discount DESC NULLS FIRST, brand NULLS LAST
