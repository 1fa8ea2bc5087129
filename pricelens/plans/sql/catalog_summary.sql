SELECT total_products, total_brands, days_tracked,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(sign(dm) * floor(abs(dm) + 0.5) AS DOUBLE) / 10 AS median_discount,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating
FROM (
  SELECT count(DISTINCT product_id) AS total_products,
         count(DISTINCT brand) AS total_brands,
         count(DISTINCT snapshot_date) AS days_tracked,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         median(CAST(round(discount_pct * 10) AS BIGINT)) AS dm,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn
  FROM products
) t
