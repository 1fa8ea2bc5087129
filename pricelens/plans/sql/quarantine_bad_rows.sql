SELECT source_file, line_no, product_id, snapshot_date, source_sort, reason
FROM (
  SELECT *,
         CASE WHEN NOT regexp_full_match(substr(snapshot_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_strptime(substr(snapshot_date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN source_sort IS NULL OR source_sort NOT IN ('popularity', 'discount', 'recommended') THEN 'unknown_sort'
              WHEN mrp IS NULL OR price IS NULL THEN 'no_price'
              WHEN mrp <= 0 THEN 'bad_mrp'
              WHEN price > mrp THEN 'price_above_mrp' END AS reason
  FROM listing_snapshots
) t
WHERE reason IS NOT NULL
