WITH product_level AS (
  SELECT product_id,
         arg_min(inventory, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE inventory IS NOT NULL) AS first_inventory,
         arg_max(inventory, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE inventory IS NOT NULL) AS last_inventory,
         max(inventory) AS max_inventory,
         CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE)
           / (count(discount_pct) * 10) AS avg_discount
  FROM products GROUP BY product_id
), flags AS (
  SELECT *,
         CASE WHEN first_inventory IS NOT NULL AND last_inventory IS NOT NULL
              THEN greatest(first_inventory - last_inventory, 0) END AS depletion,
         CASE WHEN avg_discount > 0 AND avg_discount <= 40 THEN '<40%'
              WHEN avg_discount > 40 AND avg_discount <= 60 THEN '40-60%'
              WHEN avg_discount > 60 AND avg_discount <= 75 THEN '60-75%'
              WHEN avg_discount > 75 AND avg_discount <= 100 THEN '75%+' END AS discount_bucket
  FROM product_level
), rated AS (
  SELECT *,
         CASE WHEN depletion > 0 THEN 1 ELSE 0 END AS sold_anything,
         CASE WHEN first_inventory <> 0 THEN depletion / first_inventory END AS depletion_rate,
         CASE WHEN max_inventory > first_inventory THEN 1 ELSE 0 END AS restock
  FROM flags WHERE discount_bucket IS NOT NULL
)
SELECT discount_bucket, count(*) AS products,
       round_even(round_even(avg(sold_anything), 3) * 100, 1) AS "sell_through_%",
       round_even(CAST(sum(CAST(round(depletion_rate * 1e9) AS BIGINT)) AS DOUBLE) / count(depletion_rate) / 1e9, 3) AS avg_depletion_rate,
       round_even(median(first_inventory), 3) AS median_first_inventory,
       round_even(round_even(avg(restock), 3) * 100, 1) AS "restock_%"
FROM rated
GROUP BY discount_bucket
ORDER BY min(avg_discount)
