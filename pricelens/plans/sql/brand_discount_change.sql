WITH daily AS (
  SELECT brand, snapshot_date, sum(CAST(round(discount_pct * 10) AS BIGINT)) AS s,
         count(discount_pct) AS n
  FROM products WHERE brand IS NOT NULL GROUP BY brand, snapshot_date
), per AS (
  SELECT brand, count(*) AS days,
         min(snapshot_date) FILTER (WHERE n > 0) AS first_day,
         max(snapshot_date) FILTER (WHERE n > 0) AS last_day
  FROM daily GROUP BY brand
), ends AS (
  SELECT p.brand, p.first_day, p.last_day, p.days, f.s AS fs, f.n AS fn, l.s AS ls, l.n AS ln
  FROM per p
  JOIN daily f ON f.brand = p.brand AND f.snapshot_date = p.first_day
  JOIN daily l ON l.brand = p.brand AND l.snapshot_date = p.last_day
)
SELECT brand, first_day, last_day, days,
       CAST(sign(fs) * ((2 * abs(fs) + fn) // (2 * fn)) AS DOUBLE) / 10 AS first_avg,
       CAST(sign(ls) * ((2 * abs(ls) + ln) // (2 * ln)) AS DOUBLE) / 10 AS last_avg,
       CAST(sign(CAST(ls AS HUGEINT) * fn - CAST(fs AS HUGEINT) * ln)
            * ((2 * abs(CAST(ls AS HUGEINT) * fn - CAST(fs AS HUGEINT) * ln) + CAST(ln AS HUGEINT) * fn)
               // (2 * CAST(ln AS HUGEINT) * fn)) AS DOUBLE) / 10 AS change
FROM ends
ORDER BY brand
