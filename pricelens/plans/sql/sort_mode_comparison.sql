SELECT source_sort, unique_products,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount_pct,
       CAST(sign(dm) * floor(abs(dm) + 0.5) AS DOUBLE) / 10 AS median_discount_pct,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
       CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) AS avg_rating_count,
       CAST(sign(ms) * ((2 * abs(ms) + mn) // (2 * mn)) AS DOUBLE) AS avg_mrp,
       CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS DOUBLE) AS avg_price
FROM (
  SELECT source_sort, count(DISTINCT product_id) AS unique_products,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         median(CAST(round(discount_pct * 10) AS BIGINT)) AS dm,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         sum(rating_count) AS cs, nullif(count(rating_count), 0) AS cn,
         sum(mrp) AS ms, nullif(count(mrp), 0) AS mn,
         sum(price) AS ps, nullif(count(price), 0) AS pn
  FROM products GROUP BY source_sort
) t
ORDER BY avg_discount_pct DESC NULLS LAST, source_sort
