WITH winners AS (
  SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) AS _k FROM series_updates) WHERE _k = 1),
changed AS (
  SELECT uuid, country, lat_, long_, date, confirmed, deaths, recovered, active, who_region FROM {series1} s
  WHERE uuid NOT IN (SELECT uuid FROM winners)
  UNION ALL SELECT uuid, country, lat_, long_, date, confirmed, deaths, recovered, active, who_region FROM winners WHERE change <> 'delete')
SELECT s.uuid, strftime(CAST(s.date AS DATE), '%Y%m%d') AS date_id, substr(lower(s.who_region), 1, 3) AS who_id,
  lower(substr(s.country, 1, 2) || CAST(CAST(trunc(s.lat_) AS INTEGER) AS VARCHAR) || CAST(CAST(trunc(s.long_) AS INTEGER) AS VARCHAR)) AS pop_loc_id,
  s.confirmed, s.deaths, s.recovered, s.active
FROM changed s JOIN {lookup} l ON s.country = l.country
WHERE coalesce(s.confirmed <> 0 OR s.deaths <> 0 OR s.active <> 0, false)
