WITH per_product AS (
  SELECT product_id,
         arg_min(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS first_inventory,
         arg_max(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS last_inventory,
         max(inventory) AS max_inventory,
         CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE) / (count(discount_pct) * 10) AS avg_discount,
         arg_min(brand, snapshot_date::VARCHAR || '|' || source_sort) AS brand
  FROM products GROUP BY product_id
), flagged AS (
  SELECT brand, avg_discount,
         CASE WHEN greatest(first_inventory - last_inventory, 0) > 0 THEN 1 ELSE 0 END AS sold,
         CASE WHEN max_inventory > first_inventory THEN 1 ELSE 0 END AS restocked
  FROM per_product WHERE brand IS NOT NULL
)
SELECT brand, count(*) AS products,
       CAST((2 * sum(sold) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS sell_through_pct,
       CAST((2 * sum(restocked) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS restock_pct,
       round(avg(avg_discount), 1) AS avg_discount
FROM flagged GROUP BY brand HAVING count(*) >= 5
ORDER BY products DESC, brand
