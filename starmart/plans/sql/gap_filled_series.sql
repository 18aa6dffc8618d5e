-- Every day of each location's span, gaps carrying the previous counting row.
WITH c AS (SELECT *, lead(day) OVER (PARTITION BY country, province, lat_, long_ ORDER BY day) AS nxt FROM {counting})
SELECT country, province, lat_, long_, CAST(d AS DATE) AS day, confirmed, deaths, recovered, active,
       CAST(d AS DATE) <> c.day AS filled
FROM c, unnest(generate_series(c.day, coalesce(c.nxt - INTERVAL 1 DAY, c.day), INTERVAL 1 DAY)) AS t(d)
