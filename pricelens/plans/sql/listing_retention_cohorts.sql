WITH firsts AS (
  SELECT product_id, min(snapshot_date) AS first_day FROM products GROUP BY product_id
), present AS (
  SELECT f.first_day, CAST(p.snapshot_date - f.first_day AS INTEGER) AS day_offset,
         count(DISTINCT p.product_id) AS present
  FROM products p JOIN firsts f USING (product_id)
  GROUP BY 1, 2
), sizes AS (
  SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day
)
SELECT first_day, day_offset, present, cohort_size,
       CAST((2 * present * 1000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10 AS retained_pct
FROM present JOIN sizes USING (first_day)
ORDER BY first_day, day_offset
