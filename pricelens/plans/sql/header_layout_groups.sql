WITH layouts AS (
  SELECT header, count(DISTINCT file_name) AS files, count(*) AS deliveries
  FROM snapshot_files GROUP BY header
), lines AS (
  SELECT h.header, count(DISTINCT (l.source_file, l.line_no)) AS lines
  FROM (SELECT DISTINCT header, file_name FROM snapshot_files) h
  JOIN listing_snapshots l ON l.source_file = h.file_name
  GROUP BY h.header
)
SELECT header, files, deliveries,
       CAST(len(string_split(header, ',')) AS INTEGER) AS columns,
       list_filter(['product_id', 'brand', 'gender', 'category', 'master_category',
                    'sub_category', 'article_type', 'mrp', 'price', 'discount', 'discount_type',
                    'discount_display_label', 'coupon_discount', 'best_price', 'rating',
                    'rating_count', 'list_views', 'inventory', 'available', 'sizes',
                    'has_multiple_sizes', 'season', 'is_fast_fashion', 'promotion_tags',
                    'has_promotion', 'year', 'preferred_delivery_tag', 'delivery_promise',
                    'snapshot_date', 'source_sort'],
                   lambda c: NOT list_contains(string_split(header, ','), c)) AS missing_columns,
       coalesce(lines, 0) AS lines
FROM layouts LEFT JOIN lines USING (header)
ORDER BY header
