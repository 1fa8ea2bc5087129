SELECT source_sort, row_count, unique_products, days_covered,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount_pct
FROM (
  SELECT source_sort, count(*) AS row_count,
         count(DISTINCT product_id) AS unique_products,
         count(DISTINCT snapshot_date) AS days_covered,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds,
         nullif(count(discount_pct), 0) AS dn
  FROM products GROUP BY source_sort
) t
