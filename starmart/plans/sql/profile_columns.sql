-- Type, non-null count and row count of every series column.
SELECT 'uuid' AS "column", 'bigint' AS data_type, count(uuid) AS non_null, count(*) AS rows FROM case_series
UNION ALL SELECT 'province', 'string', count(province), count(*) FROM case_series
UNION ALL SELECT 'country', 'string', count(country), count(*) FROM case_series
UNION ALL SELECT 'lat_', 'float', count(lat_), count(*) FROM case_series
UNION ALL SELECT 'long_', 'float', count(long_), count(*) FROM case_series
UNION ALL SELECT 'date', 'timestamp_ntz', count(date), count(*) FROM case_series
UNION ALL SELECT 'confirmed', 'int', count(confirmed), count(*) FROM case_series
UNION ALL SELECT 'deaths', 'int', count(deaths), count(*) FROM case_series
UNION ALL SELECT 'recovered', 'int', count(recovered), count(*) FROM case_series
UNION ALL SELECT 'active', 'int', count(active), count(*) FROM case_series
UNION ALL SELECT 'who_region', 'string', count(who_region), count(*) FROM case_series
UNION ALL SELECT 'reported_at', 'timestamp_ntz', count(reported_at), count(*) FROM case_series
