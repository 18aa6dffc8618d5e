-- One row per country and census year with parsed population.
WITH u AS (
  SELECT country, CAST(replace(y, 'population_', '') AS INTEGER) AS year, t AS population_text
  FROM (SELECT country, population_2022, population_2020, population_2015, population_2010,
               population_2000, population_1990, population_1980, population_1970 FROM {lookup})
  UNPIVOT INCLUDE NULLS (t FOR y IN (population_2022, population_2020, population_2015, population_2010,
                                     population_2000, population_1990, population_1980, population_1970)))
SELECT country, year, population_text,
  CASE WHEN regexp_full_match(regexp_replace(population_text, '^\s+|\s+$', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(population_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population
FROM u
