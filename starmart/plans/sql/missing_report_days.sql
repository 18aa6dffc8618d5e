-- Unreported days strictly inside each location's span.
WITH d AS (SELECT DISTINCT country, province, lat_, long_, CAST(date AS DATE) AS day
           FROM case_series WHERE country IS NOT NULL AND date IS NOT NULL),
s AS (SELECT country, province, lat_, long_, min(day) AS f, max(day) AS l FROM d GROUP BY 1, 2, 3, 4),
g AS (SELECT country, province, lat_, long_, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.* FROM g ANTI JOIN d
  ON g.country = d.country AND g.province IS NOT DISTINCT FROM d.province
 AND g.lat_ IS NOT DISTINCT FROM d.lat_ AND g.long_ IS NOT DISTINCT FROM d.long_ AND g.day = d.day
