SELECT product_id, source_sort, snapshot_date, prev_date, prev_inventory, inventory,
       inventory - prev_inventory AS delta,
       CASE WHEN inventory - prev_inventory > 0 THEN 'restock' ELSE 'depletion' END AS kind
FROM (
  SELECT product_id, source_sort, snapshot_date, inventory,
         lag(snapshot_date) OVER w AS prev_date, lag(inventory) OVER w AS prev_inventory
  FROM products WHERE inventory IS NOT NULL
  WINDOW w AS (PARTITION BY product_id, source_sort ORDER BY snapshot_date)
) t
WHERE prev_inventory IS NOT NULL AND prev_inventory <> inventory
