WITH product_level AS (
  SELECT product_id,
         arg_min_null(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS first_inventory,
         arg_max_null(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS last_inventory,
         max(inventory) AS max_inventory,
         CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE)
           / (count(discount_pct) * 10) AS avg_discount
  FROM products GROUP BY product_id
), flags AS (
  SELECT *,
         CASE WHEN coalesce(greatest(first_inventory - last_inventory, 0), 0) > 0 THEN 1 ELSE 0 END AS sold,
         CASE WHEN max_inventory > first_inventory THEN 1 ELSE 0 END AS restocked,
         CASE WHEN avg_discount < 40 THEN '<40%'
              WHEN avg_discount < 60 THEN '40–60%'
              WHEN avg_discount < 75 THEN '60–75%'
              ELSE '75%+' END AS discount_bucket
  FROM product_level
)
SELECT discount_bucket, count(*) AS products,
       CAST((2 * sum(sold) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS sell_through_pct,
       CAST((2 * sum(restocked) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS restock_pct,
       CAST(floor(median(first_inventory) + 0.5) AS DOUBLE) AS median_start_inventory
FROM flags
GROUP BY discount_bucket
ORDER BY min(avg_discount) ASC NULLS LAST, discount_bucket
