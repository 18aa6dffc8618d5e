-- Seven-day mean of daily new confirmed per location.
WITH n AS (
  SELECT country, province, lat_, long_, day,
    CASE WHEN lag(day) OVER w IS NULL THEN CAST(confirmed AS BIGINT)
         ELSE CAST(confirmed AS BIGINT) - lag(confirmed) OVER w END AS new_confirmed
  FROM {counting} WINDOW w AS (PARTITION BY country, province, lat_, long_ ORDER BY day))
SELECT country, province, lat_, long_, day, new_confirmed,
  avg(new_confirmed) OVER (PARTITION BY country, province, lat_, long_ ORDER BY day
                           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_new_7d
FROM n
