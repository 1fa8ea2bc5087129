WITH listings AS (
  SELECT DISTINCT product_id, source_sort, snapshot_date FROM products
), calendar AS (
  SELECT source_sort, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY source_sort ORDER BY snapshot_date) AS order_prev
  FROM (SELECT DISTINCT source_sort, snapshot_date FROM listings) d
), today AS (
  SELECT c.source_sort, c.snapshot_date, c.order_prev, l.product_id,
         EXISTS (SELECT 1 FROM listings e WHERE e.product_id = l.product_id
                 AND e.source_sort = l.source_sort AND e.snapshot_date < l.snapshot_date) AS seen_before,
         EXISTS (SELECT 1 FROM listings p WHERE p.product_id = l.product_id
                 AND p.source_sort = l.source_sort AND p.snapshot_date = c.order_prev) AS on_prev
  FROM calendar c JOIN listings l USING (source_sort, snapshot_date)
)
SELECT t.snapshot_date, t.source_sort, count(*) AS listed,
       count(*) FILTER (WHERE NOT seen_before) AS new_products,
       count(*) FILTER (WHERE seen_before AND NOT on_prev) AS returning,
       coalesce(any_value(d.dropped), 0) AS dropped
FROM today t
LEFT JOIN (
  SELECT c.snapshot_date, c.source_sort, count(*) AS dropped
  FROM calendar c JOIN listings p ON p.source_sort = c.source_sort AND p.snapshot_date = c.order_prev
  WHERE NOT EXISTS (SELECT 1 FROM listings n WHERE n.product_id = p.product_id
                    AND n.source_sort = c.source_sort AND n.snapshot_date = c.snapshot_date)
  GROUP BY 1, 2
) d USING (snapshot_date, source_sort)
GROUP BY t.snapshot_date, t.source_sort
ORDER BY t.snapshot_date, t.source_sort
