SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       page,
       count(*) AS requests,
       count(DISTINCT session_key) AS sessions,
       count(*) FILTER (WHERE page = 'brand_deep_dive' AND brand IS NOT NULL AND trim(brand) <> '') AS brand_requests,
       count(DISTINCT CASE WHEN page = 'brand_deep_dive' AND brand IS NOT NULL AND trim(brand) <> ''
                           THEN brand END) AS distinct_brands
FROM brand_requests
GROUP BY 1, 2, 3
ORDER BY 1, 3
