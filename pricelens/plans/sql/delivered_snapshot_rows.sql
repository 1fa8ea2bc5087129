-- The clean rows of delivered files only: lines of files absent from the
-- delivery manifest are never loaded.
SELECT product_id,
       CAST(strptime(substr(snapshot_date, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date,
       source_sort, brand, mrp, price, rating, rating_count, inventory,
       round_even((mrp - price) / nullif(mrp, 0) * 100 * 10, 0) / 10 AS discount_pct
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, substr(snapshot_date, 1, 10), source_sort
           ORDER BY source_file, line_no) AS arrival_rank
  FROM listing_snapshots
  WHERE source_file IN (SELECT file_name FROM snapshot_files)
) ranked
WHERE arrival_rank = 1
