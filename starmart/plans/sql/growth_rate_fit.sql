-- Least-squares slope of ln(confirmed) over each location's last fourteen days.
WITH c AS (SELECT *, max(day) OVER (PARTITION BY country, province, lat_, long_) AS last_day FROM {counting}),
p AS (SELECT *, (day >= last_day - INTERVAL 13 DAY AND confirmed > 0) AS inside FROM c)
SELECT country, province, lat_, long_, last_day,
       CAST(count(*) FILTER (WHERE inside) AS INTEGER) AS points,
       regr_slope(CASE WHEN inside THEN ln(confirmed) END,
                  CASE WHEN inside THEN CAST(day - DATE '1970-01-01' AS DOUBLE) END) AS slope
FROM p GROUP BY country, province, lat_, long_, last_day
