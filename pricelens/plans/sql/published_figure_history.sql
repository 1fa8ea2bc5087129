-- The daily trend as of every day on which files arrived, made anew from all lines known by then.
WITH file AS (
  SELECT file_name, min(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS known FROM snapshot_files GROUP BY file_name
), known_rows AS (
  SELECT r.known AS run, l.product_id, CAST(substr(l.snapshot_date, 1, 10) AS DATE) AS day, l.source_sort, l.inventory,
         CASE WHEN l.rating > 0 THEN CAST(round(l.rating * 10000) AS BIGINT) END AS r4,
         CAST(round_even((l.mrp - l.price) / nullif(l.mrp, 0) * 100 * 10, 0) AS BIGINT) AS d1
  FROM (SELECT DISTINCT known FROM file) r JOIN file f ON f.known <= r.known JOIN listing_snapshots l ON l.source_file = f.file_name
  WHERE try_cast(substr(l.snapshot_date, 1, 10) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.known, l.product_id, substr(l.snapshot_date, 1, 10), l.source_sort
                             ORDER BY l.source_file, l.line_no) = 1
), total AS (
  SELECT run, day, source_sort, count(*) AS products_listed, sum(d1) AS ds, nullif(count(d1), 0) AS dn,
         sum(r4) AS rs, nullif(count(r4), 0) AS rn, sum(inventory) AS vs, nullif(count(inventory), 0) AS vn
  FROM known_rows GROUP BY run, day, source_sort
), trend AS (
  SELECT day, source_sort, run, products_listed,
         CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 AS avg_discount,
         CAST((2 * rs + rn * 10) // (2 * rn * 10) AS DOUBLE) / 1000 AS avg_rating,
         CAST(sign(vs) * ((2 * abs(vs) + vn) // (2 * vn)) AS DOUBLE) AS avg_inventory
  FROM total
)
SELECT day AS snapshot_date, source_sort, run AS published_date, products_listed, avg_discount, avg_rating, avg_inventory
FROM trend
QUALIFY (products_listed, avg_discount, avg_rating, avg_inventory)
        IS DISTINCT FROM lag((products_listed, avg_discount, avg_rating, avg_inventory)) OVER (PARTITION BY day, source_sort ORDER BY run)
