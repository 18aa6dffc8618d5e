-- Per day: distinct uuids and distinct locations (rows with a country).
WITH d AS (SELECT CAST(date AS DATE) AS day, * FROM case_series WHERE date IS NOT NULL),
r AS (SELECT day, count(DISTINCT uuid) AS rows FROM d GROUP BY day),
l AS (SELECT day, count(*) AS locations FROM (SELECT DISTINCT day, country, province, lat_, long_ FROM d
                                             WHERE country IS NOT NULL) GROUP BY day)
SELECT r.day, r.rows, coalesce(l.locations, 0) AS locations FROM r LEFT JOIN l ON r.day = l.day
