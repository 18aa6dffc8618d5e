-- Reported days over the days of each location's span.
WITH d AS (SELECT DISTINCT country, province, lat_, long_, CAST(date AS DATE) AS day
           FROM case_series WHERE country IS NOT NULL AND date IS NOT NULL)
SELECT country, province, lat_, long_, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS BIGINT) AS span_days, count(*) AS reported_days,
       count(*) / CAST(max(day) - min(day) + 1 AS DOUBLE) AS coverage
FROM d GROUP BY 1, 2, 3, 4
