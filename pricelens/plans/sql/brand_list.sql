SELECT DISTINCT brand FROM products ORDER BY brand ASC NULLS LAST
