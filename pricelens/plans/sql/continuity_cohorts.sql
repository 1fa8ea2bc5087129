SELECT continuity_cohort, unique_products,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount_pct,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 10) // (2 * rn * 10)) AS DOUBLE) / 1000 AS avg_rating,
       CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) AS avg_rating_count
FROM (
  SELECT CASE WHEN days_present BETWEEN 1 AND 4 THEN 'Transient (1-4d)'
              WHEN days_present BETWEEN 5 AND 9 THEN 'Short (5-9d)'
              WHEN days_present BETWEEN 10 AND 14 THEN 'Medium (10-14d)'
              WHEN days_present BETWEEN 15 AND 20 THEN 'Stable (15-20d)' END AS continuity_cohort,
         count(DISTINCT product_id) AS unique_products,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn,
         sum(CAST(round(CASE WHEN rating > 0 THEN rating END * 10000) AS BIGINT)) AS rs,
         nullif(count(CASE WHEN rating > 0 THEN rating END), 0) AS rn,
         sum(rating_count) AS cs, nullif(count(rating_count), 0) AS cn,
         min(days_present) AS fewest
  FROM (SELECT p.*, d.days_present FROM products p
        JOIN (SELECT product_id, count(DISTINCT snapshot_date) AS days_present
              FROM products GROUP BY product_id) d USING (product_id)) x
  GROUP BY 1
) t
ORDER BY continuity_cohort IS NULL, fewest
