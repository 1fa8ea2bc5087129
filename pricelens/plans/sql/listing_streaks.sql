WITH days AS (
  SELECT DISTINCT product_id, snapshot_date FROM products
), islands AS (
  SELECT product_id, snapshot_date,
         snapshot_date - CAST(row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) AS INTEGER) AS island
  FROM days
), runs AS (
  SELECT product_id, island, count(*) AS len FROM islands GROUP BY 1, 2
), sorts AS (
  SELECT product_id, count(DISTINCT source_sort) AS sorts_seen,
         min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
         count(DISTINCT snapshot_date) AS days_present
  FROM products GROUP BY product_id
)
SELECT s.product_id, s.days_present, s.first_day, s.last_day,
       count(*) AS runs, max(r.len) AS longest_run,
       CAST(s.last_day - s.first_day + 1 - s.days_present AS BIGINT) AS gap_days,
       s.sorts_seen
FROM sorts s JOIN runs r USING (product_id)
GROUP BY s.product_id, s.days_present, s.first_day, s.last_day, s.sorts_seen
