-- Listings, products, discount and sell-through for each offer; offers in the tables have no backslashes.
WITH stock AS (
  SELECT product_id, arg_min(inventory, snapshot_date::VARCHAR || '|' || source_sort)
                   > arg_max(inventory, snapshot_date::VARCHAR || '|' || source_sort) AS sold
  FROM products GROUP BY product_id
), shown AS (
  SELECT product_id, discount_pct, CASE
           WHEN promotion_tags IS NULL OR trim(promotion_tags) IN ('', '[]') THEN [NULL]
           WHEN trim(promotion_tags) LIKE '[%]'
             THEN list_distinct(list_transform(regexp_extract_all(promotion_tags, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]))
           ELSE [promotion_tags] END AS found
  FROM products
), each AS (SELECT product_id, discount_pct, unnest(found) AS offer FROM shown)
SELECT offer, count(*) AS listings, count(DISTINCT product_id) AS products, avg(discount_pct) AS avg_discount,
       100.0 * count(DISTINCT product_id) FILTER (WHERE sold) / count(DISTINCT product_id) AS sell_through_pct
FROM each JOIN stock USING (product_id) GROUP BY offer
