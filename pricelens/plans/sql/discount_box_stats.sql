WITH vals AS (
  SELECT source_sort, CAST(round(discount_pct * 10) AS BIGINT) AS v,
         row_number() OVER (PARTITION BY source_sort ORDER BY discount_pct) AS pos,
         count(*) OVER (PARTITION BY source_sort) AS n
  FROM products WHERE discount_pct IS NOT NULL
), q AS (
  SELECT source_sort, n,
         least(greatest(n * 0.25 + 0.5, 1), n) AS p1,
         least(greatest(n * 0.5 + 0.5, 1), n) AS p2,
         least(greatest(n * 0.75 + 0.5, 1), n) AS p3
  FROM vals GROUP BY source_sort, n
), quart AS (
  SELECT q.source_sort, q.n,
    max(CASE WHEN pos = floor(p1) THEN v END)
      + (max(CASE WHEN pos = least(floor(p1) + 1, q.n) THEN v END)
         - max(CASE WHEN pos = floor(p1) THEN v END)) * (p1 - floor(p1)) AS q1,
    max(CASE WHEN pos = floor(p2) THEN v END)
      + (max(CASE WHEN pos = least(floor(p2) + 1, q.n) THEN v END)
         - max(CASE WHEN pos = floor(p2) THEN v END)) * (p2 - floor(p2)) AS med,
    max(CASE WHEN pos = floor(p3) THEN v END)
      + (max(CASE WHEN pos = least(floor(p3) + 1, q.n) THEN v END)
         - max(CASE WHEN pos = floor(p3) THEN v END)) * (p3 - floor(p3)) AS q3
  FROM vals JOIN q USING (source_sort)
  GROUP BY q.source_sort, q.n, p1, p2, p3
)
SELECT source_sort, CAST(quart.n AS BIGINT) AS n,
       CAST(q1 AS DOUBLE) / 10 AS q1, CAST(med AS DOUBLE) / 10 AS median, CAST(q3 AS DOUBLE) / 10 AS q3,
       CAST(min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS DOUBLE) / 10 AS lower_whisker,
       CAST(max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS DOUBLE) / 10 AS upper_whisker,
       CAST(sum(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS BIGINT) AS outliers
FROM vals JOIN quart USING (source_sort)
GROUP BY source_sort, quart.n, q1, med, q3
ORDER BY source_sort
