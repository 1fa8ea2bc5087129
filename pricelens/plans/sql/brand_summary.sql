SELECT CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(dmin AS DOUBLE) / 10 AS min_discount,
       CAST(dmax AS DOUBLE) / 10 AS max_discount,
       CAST(dmax - dmin AS DOUBLE) / 10 AS discount_range,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 100) // (2 * rn * 100)) AS DOUBLE) / 100 AS avg_rating,
       unique_products, unique_prices_seen, days_appeared
FROM (
  SELECT sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         min(CAST(round(discount_pct * 10) AS BIGINT)) AS dmin,
         max(CAST(round(discount_pct * 10) AS BIGINT)) AS dmax,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         count(DISTINCT product_id) AS unique_products,
         count(DISTINCT round(price, 0)) AS unique_prices_seen,
         count(DISTINCT snapshot_date) AS days_appeared
  FROM products WHERE brand = 'Vellmora'
) t
