-- Population per continent, each country once.
WITH l AS (SELECT continent, regexp_replace(population_2020, '^\s+|\s+$', '', 'g') AS p FROM {lookup}),
lp AS (SELECT continent, CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS pop FROM l)
SELECT continent, count(*) AS countries, CAST(sum(pop) AS BIGINT) AS population_2020,
       CAST(count(*) - count(pop) AS BIGINT) AS unknown_population
FROM lp GROUP BY continent
