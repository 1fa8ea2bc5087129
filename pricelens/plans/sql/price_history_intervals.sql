WITH marked AS (
  SELECT product_id, source_sort, snapshot_date, mrp, price,
         CASE WHEN lag(snapshot_date) OVER w IS NOT NULL
                   AND mrp IS NOT DISTINCT FROM lag(mrp) OVER w
                   AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS new_run
  FROM products
  WINDOW w AS (PARTITION BY product_id, source_sort ORDER BY snapshot_date)
), numbered AS (
  SELECT *, sum(new_run) OVER (PARTITION BY product_id, source_sort ORDER BY snapshot_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
), runs AS (
  SELECT product_id, source_sort, run, min(snapshot_date) AS valid_from,
         max(snapshot_date) AS valid_to, any_value(mrp) AS mrp, any_value(price) AS price,
         count(*) AS snapshots
  FROM numbered GROUP BY 1, 2, 3
)
SELECT product_id, source_sort, valid_from, valid_to,
       lead(valid_from) OVER (PARTITION BY product_id, source_sort ORDER BY run) AS next_change,
       mrp, price, snapshots,
       lead(valid_from) OVER (PARTITION BY product_id, source_sort ORDER BY run) IS NULL AS is_current
FROM runs
ORDER BY product_id, source_sort, valid_from
