WITH lines AS (
  SELECT DISTINCT source_file, line_no, substr(snapshot_date, 1, 10) AS day, source_sort
  FROM listing_snapshots
)
SELECT f.delivery_id, f.file_name, f.row_count,
       count(l.line_no) AS found_rows,
       f.row_count = count(l.line_no) AS count_ok,
       count(l.line_no) FILTER (WHERE l.day IS DISTINCT FROM f.snapshot_date) AS date_mismatch_rows,
       count(l.line_no) FILTER (WHERE l.source_sort IS DISTINCT FROM f.source_sort) AS sort_mismatch_rows,
       CAST(any_value(f.delivery_number) AS INTEGER) AS delivery_number
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS delivery_number
      FROM snapshot_files) f
LEFT JOIN lines l ON l.source_file = f.file_name
GROUP BY f.delivery_id, f.file_name, f.row_count
ORDER BY f.delivery_id
