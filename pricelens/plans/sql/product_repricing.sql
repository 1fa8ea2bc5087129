WITH priced AS (
  SELECT product_id, source_sort, price,
         lag(price) OVER (PARTITION BY product_id, source_sort ORDER BY snapshot_date) AS prev_price
  FROM products WHERE price IS NOT NULL
), listed AS (
  SELECT product_id, source_sort, mrp,
         lag(mrp) OVER (PARTITION BY product_id, source_sort ORDER BY snapshot_date) AS prev_mrp
  FROM products WHERE mrp IS NOT NULL
), pc AS (
  SELECT product_id, source_sort,
         count(*) FILTER (WHERE prev_price IS NOT NULL AND price <> prev_price) AS price_changes
  FROM priced GROUP BY 1, 2
), mc AS (
  SELECT product_id, source_sort,
         count(*) FILTER (WHERE prev_mrp IS NOT NULL AND mrp <> prev_mrp) AS mrp_changes,
         coalesce(bool_or(prev_mrp IS NOT NULL AND mrp > prev_mrp), false) AS mrp_raised
  FROM listed GROUP BY 1, 2
)
SELECT p.product_id, p.source_sort, count(*) AS observations,
       count(DISTINCT price) AS distinct_prices, count(DISTINCT mrp) AS distinct_mrps,
       min(price) AS min_price, max(price) AS max_price,
       coalesce(any_value(pc.price_changes), 0) AS price_changes,
       coalesce(any_value(mc.mrp_changes), 0) AS mrp_changes,
       coalesce(any_value(mc.mrp_raised), false) AS mrp_raised
FROM products p
LEFT JOIN pc USING (product_id, source_sort)
LEFT JOIN mc USING (product_id, source_sort)
GROUP BY p.product_id, p.source_sort
