SELECT sort_set, count(*) AS products, sum(rows) AS rows,
       CAST(sign(sum(ds)) * ((2 * abs(sum(ds)) + sum(dn)) // (2 * nullif(sum(dn), 0))) AS DOUBLE) / 10 AS avg_discount
FROM (
  SELECT product_id, array_to_string(list_sort(list(DISTINCT source_sort)), '+') AS sort_set,
         count(*) AS rows, sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds,
         count(discount_pct) AS dn
  FROM products GROUP BY product_id
) t
GROUP BY sort_set
ORDER BY sort_set
