-- Row counts of the five star tables.
WITH c AS {conformed}
SELECT 'fact_covid' AS name, count(*) AS row_count FROM c
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT date_id, year, month, day FROM c)
UNION ALL SELECT 'dim_who_region', count(*) FROM (SELECT DISTINCT who_id, who_region FROM c)
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM c)
UNION ALL SELECT 'dim_population', count(*) FROM (SELECT DISTINCT pop_loc_id, population_2020 FROM c)
