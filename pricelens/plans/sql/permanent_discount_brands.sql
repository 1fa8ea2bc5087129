WITH per_product AS (
  SELECT brand, product_id, count(DISTINCT price) AS prices,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS s, count(discount_pct) AS n,
         min(CAST(round(discount_pct * 10) AS BIGINT)) AS lo,
         max(CAST(round(discount_pct * 10) AS BIGINT)) AS hi
  FROM products WHERE brand IS NOT NULL GROUP BY brand, product_id
), per AS (
  SELECT brand, count(*) AS products, count(*) FILTER (WHERE prices = 1) AS never_repriced,
         sum(s) AS ds, nullif(sum(n), 0) AS dn, max(hi) - min(lo) AS dr
  FROM per_product GROUP BY brand HAVING count(*) >= 5
)
SELECT brand, products, never_repriced,
       CAST((2 * never_repriced * 1000 + products) // (2 * products) AS DOUBLE) / 10 AS never_repriced_pct,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
       CAST(dr AS DOUBLE) / 10 AS discount_range,
       dr = 0 AS fixed_label
FROM per
ORDER BY avg_discount DESC NULLS LAST, brand
