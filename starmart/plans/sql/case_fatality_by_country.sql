-- Summed peak deaths over summed peak confirmed per country.
WITH p AS (SELECT country, lat_, long_, max(confirmed) AS pc, max(deaths) AS pd FROM case_series
           WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
           GROUP BY country, lat_, long_),
t AS (SELECT country, CAST(coalesce(sum(pc), 0) AS BIGINT) AS total_confirmed,
             CAST(coalesce(sum(pd), 0) AS BIGINT) AS total_deaths FROM p GROUP BY country)
SELECT country, total_confirmed, total_deaths,
       CASE WHEN total_confirmed <> 0 THEN total_deaths / total_confirmed END AS fatality_ratio
FROM t
