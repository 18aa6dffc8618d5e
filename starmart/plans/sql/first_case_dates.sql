-- First day with a confirmed case per country and the largest count that day.
WITH r AS (SELECT country, CAST(date AS DATE) AS day, confirmed FROM case_series
           WHERE country IS NOT NULL AND date IS NOT NULL AND confirmed > 0),
f AS (SELECT country, min(day) AS first_case_day FROM r GROUP BY country)
SELECT f.country, f.first_case_day, max(r.confirmed) AS first_confirmed
FROM f JOIN r ON f.country = r.country AND r.day = f.first_case_day GROUP BY 1, 2
