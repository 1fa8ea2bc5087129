SELECT product_id, rows, first_day, last_day, days_present,
       CAST(last_day - first_day + 1 AS INTEGER) AS span_days,
       CAST(last_day - first_day + 1 - days_present AS INTEGER) AS gap_days,
       sort_orders,
       CASE WHEN days_present BETWEEN 1 AND 4 THEN 'Transient (1-4d)'
            WHEN days_present BETWEEN 5 AND 9 THEN 'Short (5-9d)'
            WHEN days_present BETWEEN 10 AND 14 THEN 'Medium (10-14d)'
            WHEN days_present BETWEEN 15 AND 20 THEN 'Stable (15-20d)' END AS cohort
FROM (
  SELECT product_id, count(*) AS rows, min(snapshot_date) AS first_day,
         max(snapshot_date) AS last_day, count(DISTINCT snapshot_date) AS days_present,
         list_sort(list(DISTINCT source_sort)) AS sort_orders
  FROM products GROUP BY product_id
) t
