SELECT source_sort, from_band, to_band, count(*) AS products,
       CAST(sign(sum(ch)) * ((2 * abs(sum(ch)) + count(ch)) // (2 * count(ch))) AS DOUBLE) / 10 AS avg_change
FROM (
  SELECT source_sort,
         CASE WHEN f < 40 THEN '<40%' WHEN f < 60 THEN '40-60%' WHEN f < 75 THEN '60-75%' ELSE '75%+' END AS from_band,
         CASE WHEN l < 40 THEN '<40%' WHEN l < 60 THEN '40-60%' WHEN l < 75 THEN '60-75%' ELSE '75%+' END AS to_band,
         CAST(round(l * 10) AS BIGINT) - CAST(round(f * 10) AS BIGINT) AS ch
  FROM (
    SELECT product_id, source_sort,
           arg_min(discount_pct, snapshot_date) AS f, arg_max(discount_pct, snapshot_date) AS l
    FROM products WHERE discount_pct IS NOT NULL GROUP BY product_id, source_sort) p
) t
GROUP BY source_sort, from_band, to_band
ORDER BY source_sort, from_band, to_band
