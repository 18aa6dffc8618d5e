-- Confirmed per million inhabitants for each lookup country.
WITH t AS (
  SELECT country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed
  FROM (SELECT country, lat_, long_, max(confirmed) AS peak FROM case_series
        WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
        GROUP BY country, lat_, long_) GROUP BY country),
l AS (SELECT country, regexp_replace(population_2020, '^\s+|\s+$', '', 'g') AS p FROM {lookup}),
lp AS (SELECT country, CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS population FROM l)
SELECT lp.country, lp.population, CAST(coalesce(t.total_confirmed, 0) AS BIGINT) AS total_confirmed,
       CASE WHEN lp.population > 0 THEN coalesce(t.total_confirmed, 0) / lp.population * 1000000 END AS per_million
FROM lp LEFT JOIN t ON lp.country = t.country
