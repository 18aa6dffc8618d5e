WITH winners AS (
  SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) AS _k FROM series_updates) WHERE _k = 1),
changed AS (
  SELECT uuid, country, lat_, long_, date, confirmed, deaths, recovered, active, who_region FROM {series1} s
  WHERE uuid NOT IN (SELECT uuid FROM winners)
  UNION ALL SELECT uuid, country, lat_, long_, date, confirmed, deaths, recovered, active, who_region FROM winners WHERE change <> 'delete'),
rows AS (
  SELECT 1 AS release, uuid, country, lat_, long_, date, confirmed, deaths, active, who_region FROM {series1}
  UNION ALL SELECT 2, uuid, country, lat_, long_, date, confirmed, deaths, active, who_region FROM changed),
facts AS (
  SELECT s.*, l.population_2020, lower(substr(s.country, 1, 2) || CAST(CAST(trunc(s.lat_) AS INTEGER) AS VARCHAR) || CAST(CAST(trunc(s.long_) AS INTEGER) AS VARCHAR)) AS pop_loc_id
  FROM rows s JOIN {lookup} l ON s.country = l.country WHERE coalesce(s.confirmed <> 0 OR s.deaths <> 0 OR s.active <> 0, false))
SELECT CAST(release AS INTEGER) AS release, 'fact_covid' AS name, count(*) AS row_count FROM facts GROUP BY release
UNION ALL SELECT release, 'dim_date', count(*) FROM (SELECT DISTINCT release, CAST(date AS DATE) FROM facts) GROUP BY release
UNION ALL SELECT release, 'dim_who_region', count(*) FROM (SELECT DISTINCT release, who_region FROM facts) GROUP BY release
UNION ALL SELECT release, 'dim_location', count(*) FROM (SELECT DISTINCT release, country, lat_, long_ FROM facts) GROUP BY release
UNION ALL SELECT release, 'dim_population', count(*) FROM (SELECT DISTINCT release, pop_loc_id, population_2020 FROM facts) GROUP BY release
