-- Location-days with more than one uuid.
SELECT country, province, lat_, long_, CAST(date AS DATE) AS day, count(*) AS versions,
       min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM {series1} WHERE country IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
