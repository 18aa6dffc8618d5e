-- Monthly peaks of the most frequent country, ties to the smallest name.
WITH c AS (SELECT country FROM case_series WHERE country IS NOT NULL
           GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
SELECT strftime(CAST(date AS DATE), '%m') AS month,
       max(confirmed) AS max_confirmed, max(deaths) AS max_deaths, max(recovered) AS max_recovered
FROM case_series WHERE country = (SELECT country FROM c) AND date IS NOT NULL
GROUP BY 1
