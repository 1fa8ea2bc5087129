SELECT snapshot_date, source_sort, rows, checked, mismatched, negative,
       CAST((2 * mismatched * 1000 + checked) // (2 * nullif(checked, 0)) AS DOUBLE) / 10 AS mismatch_pct
FROM (
  SELECT snapshot_date, source_sort, count(*) AS rows,
         count(*) FILTER (WHERE discount IS NOT NULL AND discount_pct IS NOT NULL) AS checked,
         count(*) FILTER (WHERE discount IS NOT NULL AND discount_pct IS NOT NULL
                          AND abs(discount - discount_pct) > 1.0) AS mismatched,
         count(*) FILTER (WHERE discount_pct < 0) AS negative
  FROM products GROUP BY snapshot_date, source_sort
) t
ORDER BY snapshot_date, source_sort
