WITH asked AS (
  SELECT brand, count(*) AS requests, count(DISTINCT session_key) AS sessions,
         min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM brand_requests WHERE page = 'brand_deep_dive' AND brand IS NOT NULL GROUP BY brand
), listed AS (
  SELECT brand, count(DISTINCT product_id) AS products, count(DISTINCT snapshot_date) AS days_listed,
         sum(CAST(round(discount_pct * 10) AS BIGINT)) AS ds, nullif(count(discount_pct), 0) AS dn
  FROM products WHERE brand IS NOT NULL GROUP BY brand
)
SELECT brand, requests, sessions, first_request, last_request, products, days_listed,
       CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount
FROM asked JOIN listed USING (brand)
ORDER BY requests DESC, brand
