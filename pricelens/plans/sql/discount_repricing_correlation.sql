WITH b AS (
  SELECT brand,
         CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE) / (count(discount_pct) * 10) AS x,
         CAST(count(DISTINCT price) AS DOUBLE) AS y
  FROM products WHERE brand IS NOT NULL GROUP BY brand
  HAVING count(DISTINCT product_id) >= 5 AND count(discount_pct) > 0
)
SELECT count(*) AS brands,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson_r,
       avg(x) AS mean_x, avg(y) AS mean_y
FROM b
