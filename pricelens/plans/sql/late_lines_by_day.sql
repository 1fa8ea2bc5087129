WITH arrival AS (
  SELECT file_name, min(received_at) AS arrived FROM snapshot_files GROUP BY file_name
), keys AS (
  SELECT l.product_id, CAST(substr(l.snapshot_date, 1, 10) AS DATE) AS snapshot_date, l.source_sort,
         min(a.arrived) AS arrived
  FROM listing_snapshots l LEFT JOIN arrival a ON a.file_name = l.source_file
  GROUP BY 1, 2, 3
), delays AS (
  SELECT *, CAST(epoch_us(arrived) - (snapshot_date + 1 - DATE '1970-01-01') * 86400000000 AS DOUBLE)
              / 3600000000.0 AS delay
  FROM keys
)
SELECT snapshot_date, source_sort, count(*) AS keys,
       count(*) FILTER (WHERE delay > 24) AS after_24h,
       count(*) FILTER (WHERE delay > 48) AS after_48h,
       count(*) FILTER (WHERE arrived IS NULL) AS unknown_arrival,
       max(delay) AS max_delay_hours
FROM delays GROUP BY snapshot_date, source_sort
ORDER BY snapshot_date, source_sort
