SELECT source_sort, brand, unique_products, avg_discount, avg_rating, avg_rating_count
FROM (
  SELECT source_sort, brand, unique_products,
         CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
         CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
         CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) AS avg_rating_count,
         row_number() OVER (PARTITION BY source_sort
                            ORDER BY unique_products DESC, brand ASC NULLS LAST) AS rnk
  FROM (
    SELECT source_sort, brand, count(DISTINCT product_id) AS unique_products,
           sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
           sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
           nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
           sum(rating_count) AS cs, nullif(count(rating_count), 0) AS cn
    FROM products GROUP BY source_sort, brand) g
) t
WHERE rnk <= 10
ORDER BY source_sort, rnk
