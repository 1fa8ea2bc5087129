-- Daily price indexes of the products listed on both of two neighbouring days, each day chained to the one before.
WITH entry AS (
  SELECT product_id, snapshot_date AS day, price, mrp FROM products WHERE price > 0 AND mrp > 0
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY source_sort) = 1
), calendar AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT day FROM entry) d
), step AS (
  SELECT c.day, count(now.price) AS matched,
         coalesce(exp(avg(ln(now.price / was.price))), 1) AS p, coalesce(exp(avg(ln(now.mrp / was.mrp))), 1) AS m
  FROM calendar c
  LEFT JOIN entry was ON was.day = c.day_before
  LEFT JOIN entry now ON now.day = c.day AND now.product_id = was.product_id
  GROUP BY c.day
)
SELECT day AS snapshot_date, matched AS matched_products, 100 * product(p) OVER (ORDER BY day) AS price_index,
       100 * product(m) OVER (ORDER BY day) AS list_price_index
FROM step ORDER BY day
