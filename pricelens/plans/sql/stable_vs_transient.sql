SELECT disc_bucket, cohort, unique_products,
       CAST(sign(rs) * ((2 * abs(rs) + rn * 10) // (2 * rn * 10)) AS DOUBLE) / 1000 AS avg_rating,
       CAST(sign(rm2) * ((2 * abs(rm2) + 20) // 40) AS DOUBLE) / 1000 AS median_rating
FROM (
  SELECT disc_bucket, cohort, count(DISTINCT product_id) AS unique_products,
         sum(CAST(round(rating * 10000) AS BIGINT)) AS rs, count(rating) AS rn,
         CAST(round(median(CAST(round(rating * 10000) AS BIGINT)) * 2) AS BIGINT) AS rm2
  FROM (
    SELECT product_id, rating,
           CASE WHEN days_present BETWEEN 1 AND 4 THEN 'Transient (1-4d)'
                WHEN days_present BETWEEN 15 AND 20 THEN 'Stable (15-20d)' END AS cohort,
           CASE WHEN avg_discount < 40 THEN '<40%'
                WHEN avg_discount < 60 THEN '40-60%'
                WHEN avg_discount < 75 THEN '60-75%'
                ELSE '75%+' END AS disc_bucket
    FROM (
      SELECT r.product_id, r.rating, a.days_present, a.avg_discount
      FROM products r
      JOIN (SELECT product_id, count(DISTINCT snapshot_date) AS days_present,
                   CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE)
                     / (count(discount_pct) * 10) AS avg_discount
            FROM products WHERE rating > 0 GROUP BY product_id) a USING (product_id)
      WHERE r.rating > 0) s
  ) c
  WHERE cohort IS NOT NULL
  GROUP BY disc_bucket, cohort
) t
ORDER BY CAST(disc_bucket AS BLOB), CAST(cohort AS BLOB)
