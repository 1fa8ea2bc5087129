SELECT product_id, snapshot_date, source_sort, copies, files,
       kept.source_file AS kept_file, kept.line_no AS kept_line,
       distinct_prices, distinct_inventories,
       distinct_prices > 1 OR distinct_inventories > 1 AS conflicting
FROM (
  SELECT product_id, CAST(substr(snapshot_date, 1, 10) AS DATE) AS snapshot_date, source_sort,
         count(DISTINCT (source_file, line_no)) AS copies,
         count(DISTINCT source_file) AS files,
         min({'source_file': source_file, 'line_no': line_no}) AS kept,
         count(DISTINCT price) AS distinct_prices,
         count(DISTINCT inventory) AS distinct_inventories
  FROM listing_snapshots GROUP BY 1, 2, 3
) t
WHERE copies > 1
ORDER BY product_id, snapshot_date, source_sort
