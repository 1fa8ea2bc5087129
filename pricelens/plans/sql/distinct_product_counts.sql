-- Different products of each brand, and of all, over the delivered files: so far
-- and in the last 30, 7 and 1 days up to the last day of the catalog.
WITH kept AS (
  SELECT product_id, brand, CAST(strptime(substr(snapshot_date, 1, 10), '%Y-%m-%d') AS DATE) AS listed
  FROM listing_snapshots
  WHERE source_file IN (SELECT file_name FROM snapshot_files)
  QUALIFY row_number() OVER (PARTITION BY product_id, listed, source_sort ORDER BY source_file, line_no) = 1
), aged AS (
  SELECT product_id, brand, (SELECT max(listed) FROM kept) - listed AS age FROM kept
)
SELECT CASE WHEN grouping(brand) = 1 THEN 'catalog' ELSE 'brand' END AS scope, brand,
       count(DISTINCT product_id) AS products,
       count(DISTINCT CASE WHEN age < 30 THEN product_id END) AS last_30_days,
       count(DISTINCT CASE WHEN age < 7 THEN product_id END) AS last_7_days,
       count(DISTINCT CASE WHEN age < 1 THEN product_id END) AS last_day
FROM aged GROUP BY GROUPING SETS ((brand), ())
