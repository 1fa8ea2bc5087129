-- What the products of each discount band cost beside the median of their gender and article type.
WITH one AS (
  SELECT product_id, median(price) AS p,
         arg_max(struct_pack(g := gender, a := article_type), snapshot_date::VARCHAR || '|' || source_sort) AS peers,
         CAST(sum(CAST(round(discount_pct * 10) AS BIGINT)) AS DOUBLE) / (count(discount_pct) * 10) AS d
  FROM products GROUP BY product_id HAVING count(price) > 0
), beside AS (
  SELECT *, median(p) OVER (PARTITION BY peers.g, peers.a) AS usual FROM one
)
SELECT CASE WHEN d > 0 AND d <= 40 THEN '<40%' WHEN d > 40 AND d <= 60 THEN '40-60%'
            WHEN d > 60 AND d <= 75 THEN '60-75%' WHEN d > 75 AND d <= 100 THEN '75%+' END AS discount_bucket,
       count(*) AS products, median(CASE WHEN usual <> 0 THEN p / usual * 100 END) AS price_vs_peers_pct,
       100.0 * count(*) FILTER (WHERE p < usual) / count(*) AS cheaper_pct
FROM beside GROUP BY 1
