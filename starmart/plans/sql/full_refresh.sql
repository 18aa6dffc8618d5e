-- Source, filter and join row counts, and the five star tables.
WITH s AS {series1}, c AS {conformed}
SELECT 'source_series' AS name, count(*) AS row_count FROM s
UNION ALL SELECT 'source_lookup', count(*) FROM country_facts
UNION ALL SELECT 'filtered_out', count(*) FROM s
  WHERE NOT coalesce(confirmed <> 0 OR deaths <> 0 OR active <> 0, false)
UNION ALL SELECT 'unmatched', count(*) FROM s LEFT JOIN (SELECT DISTINCT country AS lc FROM country_facts) l
  ON s.country = l.lc WHERE coalesce(confirmed <> 0 OR deaths <> 0 OR active <> 0, false) AND l.lc IS NULL
UNION ALL SELECT 'fact_covid', count(*) FROM c
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT date_id, year, month, day FROM c)
UNION ALL SELECT 'dim_who_region', count(*) FROM (SELECT DISTINCT who_id, who_region FROM c)
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM c)
UNION ALL SELECT 'dim_population', count(*) FROM (SELECT DISTINCT pop_loc_id, population_2020 FROM c)
