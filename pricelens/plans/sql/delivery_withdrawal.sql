-- Rows that each file gives to the clean table, with all files and without those that their manifest contradicts.
WITH line AS (
  SELECT DISTINCT source_file, line_no, product_id, substr(snapshot_date, 1, 10) AS day, source_sort FROM listing_snapshots
), faulty AS (
  SELECT DISTINCT f.file_name FROM snapshot_files f
  WHERE f.row_count <> (SELECT count(DISTINCT line_no) FROM line WHERE source_file = f.file_name)
     OR EXISTS (SELECT 1 FROM line WHERE source_file = f.file_name
                AND (day IS DISTINCT FROM f.snapshot_date OR line.source_sort IS DISTINCT FROM f.source_sort))
), dated AS (
  SELECT *, source_file IN (SELECT file_name FROM faulty) AS gone FROM line WHERE try_cast(day AS DATE) IS NOT NULL
), before AS (
  SELECT source_file FROM dated QUALIFY row_number() OVER (PARTITION BY product_id, day, source_sort ORDER BY source_file, line_no) = 1
), after AS (
  SELECT source_file FROM dated WHERE NOT gone
  QUALIFY row_number() OVER (PARTITION BY product_id, day, source_sort ORDER BY source_file, line_no) = 1
)
SELECT source_file, source_file IN (SELECT file_name FROM faulty) AS withdrawn,
       (SELECT count(*) FROM before b WHERE b.source_file = f.source_file) AS rows_before,
       (SELECT count(*) FROM after a WHERE a.source_file = f.source_file) AS rows_after
FROM (SELECT DISTINCT source_file FROM listing_snapshots) f
