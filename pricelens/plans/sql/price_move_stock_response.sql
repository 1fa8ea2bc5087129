-- Units that left the stock each day before and after a price was cut, raised or kept.
WITH entry AS (
  SELECT * FROM products WHERE price IS NOT NULL AND inventory IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY source_sort) = 1
), trio AS (
  SELECT product_id, price - lag(price) OVER s AS change,
         greatest(lag(inventory) OVER s - inventory, 0) / (snapshot_date - lag(snapshot_date) OVER s) AS before,
         greatest(inventory - lead(inventory) OVER s, 0) / (lead(snapshot_date) OVER s - snapshot_date) AS after,
         lag(product_id) OVER s IS NOT NULL AND lead(product_id) OVER s IS NOT NULL AS whole
  FROM entry WINDOW s AS (PARTITION BY product_id ORDER BY snapshot_date)
)
SELECT CASE sign(change) WHEN -1 THEN 'cut' WHEN 1 THEN 'rise' ELSE 'same' END AS move, count(*) AS cases,
       count(DISTINCT product_id) AS products, avg(before) AS units_per_day_before, avg(after) AS units_per_day_after,
       100.0 * count(*) FILTER (WHERE after > before) / count(*) AS faster_pct
FROM trio WHERE whole GROUP BY 1
