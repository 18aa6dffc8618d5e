-- Keys with more than one row in their dimension.
WITH c AS {conformed},
r AS (SELECT DISTINCT who_id, who_region FROM c),
l AS (SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM c),
p AS (SELECT DISTINCT pop_loc_id, population_2020 FROM c)
SELECT 'dim_who_region' AS dimension, who_id AS key_value, count(*) AS rows, CAST(NULL AS BIGINT) AS countries
FROM r WHERE who_id IS NOT NULL GROUP BY who_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', pop_loc_id, count(*), count(DISTINCT country)
FROM l WHERE pop_loc_id IS NOT NULL GROUP BY pop_loc_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_population', pop_loc_id, count(*), CAST(NULL AS BIGINT)
FROM p WHERE pop_loc_id IS NOT NULL GROUP BY pop_loc_id HAVING count(*) > 1
