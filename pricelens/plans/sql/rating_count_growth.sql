SELECT product_id, first_count, last_count, last_count - first_count AS growth,
       CAST(last_day - first_day AS INTEGER) AS days_between,
       coalesce(last_rating > 0, false) AS rated_last
FROM (
  SELECT product_id,
         arg_min(rating_count, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE rating_count IS NOT NULL) AS first_count,
         arg_max(rating_count, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE rating_count IS NOT NULL) AS last_count,
         arg_min(snapshot_date, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE rating_count IS NOT NULL) AS first_day,
         arg_max(snapshot_date, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE rating_count IS NOT NULL) AS last_day,
         arg_max_null(rating, snapshot_date::VARCHAR || '|' || source_sort) FILTER (WHERE rating_count IS NOT NULL) AS last_rating
  FROM products GROUP BY product_id
) t
