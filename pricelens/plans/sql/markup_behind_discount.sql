-- Discounts that deepened while the selling price stayed or rose.
SELECT now.product_id, now.source_sort, now.snapshot_date, was.snapshot_date AS prev_date, now.brand,
       was.mrp AS prev_mrp, now.mrp, was.price AS prev_price, now.price,
       was.discount_pct AS prev_discount_pct, now.discount_pct
FROM products now
ASOF JOIN (SELECT * FROM products WHERE discount_pct IS NOT NULL) was
  ON now.product_id = was.product_id AND now.source_sort = was.source_sort AND now.snapshot_date > was.snapshot_date
WHERE now.discount_pct > was.discount_pct AND now.price >= was.price
