-- Country totals through the fact-to-location join.
WITH c AS {conformed},
l AS (SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM c),
j AS (SELECT l.country, l.lat_, l.long_, f.confirmed FROM c f JOIN l ON f.pop_loc_id = l.pop_loc_id),
p AS (SELECT country, lat_, long_, max(confirmed) AS peak FROM j
      WHERE lat_ IS NOT NULL AND long_ IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed FROM p GROUP BY country
