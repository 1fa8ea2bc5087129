SELECT product_id, first_inventory, last_inventory, max_inventory, days_present, depletion,
       avg_discount,
       CASE WHEN first_inventory <> 0 THEN CAST(depletion AS DOUBLE) / first_inventory END AS depletion_rate,
       coalesce(max_inventory > first_inventory, false) AS restock_flag,
       CASE WHEN depletion > 0 THEN 1 ELSE 0 END AS sold_anything,
       CASE WHEN avg_discount > 0 AND avg_discount <= 40 THEN '<40%'
            WHEN avg_discount > 40 AND avg_discount <= 60 THEN '40-60%'
            WHEN avg_discount > 60 AND avg_discount <= 75 THEN '60-75%'
            WHEN avg_discount > 75 AND avg_discount <= 100 THEN '75%+' END AS discount_bucket
FROM (
  SELECT *, CASE WHEN first_inventory IS NOT NULL AND last_inventory IS NOT NULL
                 THEN greatest(first_inventory - last_inventory, 0) END AS depletion
  FROM (
    SELECT product_id,
           arg_min(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS first_inventory,
           arg_max(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS last_inventory,
           max(inventory) AS max_inventory,
           count(DISTINCT snapshot_date) AS days_present,
           CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE)
             / (count(discount_pct) * 10) AS avg_discount
    FROM products GROUP BY product_id) a
) b
