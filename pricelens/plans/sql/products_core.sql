SELECT product_id, snapshot_date, source_sort, brand, mrp, price, rating, rating_count,
       inventory, discount_pct
FROM products
