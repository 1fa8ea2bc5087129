-- The clean products table from raw snapshot lines (DuckDB): one row per
-- (product_id, day, source_sort), the earliest line by (source_file, line_no),
-- flags as 0/1, and discount_pct rounded ties-to-even to one decimal.
SELECT product_id, brand, gender, category, master_category, sub_category, article_type,
       mrp, price, discount, discount_type, discount_display_label, coupon_discount,
       best_price, rating, rating_count, list_views, inventory,
       CAST(available AS INTEGER) AS available, sizes,
       CAST(has_multiple_sizes AS INTEGER) AS has_multiple_sizes, season,
       CAST(is_fast_fashion AS INTEGER) AS is_fast_fashion, promotion_tags,
       CAST(has_promotion AS INTEGER) AS has_promotion, year, preferred_delivery_tag,
       delivery_promise,
       CAST(strptime(substr(snapshot_date, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date,
       source_sort,
       round_even((mrp - price) / nullif(mrp, 0) * 100 * 10, 0) / 10 AS discount_pct
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, substr(snapshot_date, 1, 10), source_sort
           ORDER BY source_file, line_no) AS arrival_rank
  FROM listing_snapshots
) ranked
WHERE arrival_rank = 1
