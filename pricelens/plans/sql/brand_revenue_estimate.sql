-- Stock that fell between neighbouring days, valued at the earlier day's prices.
WITH entry AS (
  SELECT * FROM products WHERE inventory IS NOT NULL AND price IS NOT NULL AND mrp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY source_sort) = 1
), pair AS (
  SELECT brand, product_id, price, mrp, inventory - lead(inventory) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS fall
  FROM entry
), total AS (
  SELECT brand, count(DISTINCT product_id) AS products, CAST(sum(greatest(fall, 0)) AS BIGINT) AS units_sold,
         CAST(sum(greatest(fall, 0) * price) AS BIGINT) AS revenue, CAST(sum(greatest(fall, 0) * mrp) AS BIGINT) AS list_value
  FROM pair WHERE fall IS NOT NULL GROUP BY brand
)
SELECT *, CASE WHEN list_value <> 0 THEN (list_value - revenue) / list_value * 100 END AS given_away_pct FROM total
