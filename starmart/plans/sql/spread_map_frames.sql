-- Per day and location of the fact-to-location join, the largest measures.
WITH c AS {conformed},
l AS (SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM c)
SELECT f.date_id, l.country, l.lat_, l.long_, max(f.confirmed) AS confirmed, max(f.deaths) AS deaths,
       max(f.recovered) AS recovered, max(f.active) AS active
FROM c f JOIN l ON f.pop_loc_id = l.pop_loc_id GROUP BY 1, 2, 3, 4
