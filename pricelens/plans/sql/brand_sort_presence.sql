SELECT brand,
       count(DISTINCT CASE WHEN p.source_sort = 'popularity' AND m.source_sort IS NOT NULL THEN product_id END) AS popularity_products,
       count(DISTINCT CASE WHEN p.source_sort = 'discount' AND m.source_sort IS NOT NULL THEN product_id END) AS discount_products,
       count(DISTINCT CASE WHEN p.source_sort = 'recommended' AND m.source_sort IS NOT NULL THEN product_id END) AS recommended_products,
       count(*) FILTER (WHERE m.is_organic) AS organic_rows,
       count(*) FILTER (WHERE m.is_organic) = 0 AS discount_only
FROM products p LEFT JOIN sort_modes m USING (source_sort)
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY brand
