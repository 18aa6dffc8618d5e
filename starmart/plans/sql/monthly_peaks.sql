-- Per country and two-digit month label, each measure's largest value.
SELECT country, strftime(CAST(date AS DATE), '%m') AS month,
       max(confirmed) AS max_confirmed, max(deaths) AS max_deaths, max(recovered) AS max_recovered
FROM case_series WHERE country IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
