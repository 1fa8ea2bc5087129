SELECT product_id, source_sort, snapshot_date, prev_date, prev_price, price,
       CASE WHEN prev_price <> 0 THEN CAST(price - prev_price AS DOUBLE) / prev_price * 100 END AS change_pct,
       CASE WHEN price < prev_price THEN 'down' ELSE 'up' END AS direction
FROM (
  SELECT product_id, source_sort, snapshot_date, price,
         lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM products WHERE price IS NOT NULL
  WINDOW w AS (PARTITION BY product_id, source_sort ORDER BY snapshot_date)
) t
WHERE prev_price IS NOT NULL AND prev_price <> price
