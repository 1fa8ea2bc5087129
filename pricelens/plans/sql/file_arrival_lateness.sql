SELECT delivery_id, file_name, CAST(snapshot_date AS DATE) AS day, source_sort, received_at,
       CAST(epoch_us(received_at) - (CAST(snapshot_date AS DATE) + 1 - DATE '1970-01-01') * 86400000000 AS DOUBLE)
         / 3600000000.0 AS lateness_hours,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS INTEGER) AS delivery_rank,
       row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) > 1 AS is_repeat,
       contains(file_name, 'rescrape') AS is_rescrape,
       CAST(epoch_us(received_at) - (CAST(snapshot_date AS DATE) + 1 - DATE '1970-01-01') * 86400000000 AS DOUBLE)
         / 3600000000.0 > 24 AS late
FROM snapshot_files
ORDER BY delivery_id
