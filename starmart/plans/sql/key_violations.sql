-- Null or repeated key values of both sources.
WITH s AS (SELECT uuid, count(*) AS row_count, count(DISTINCT (province, country, lat_, long_, date,
             confirmed, deaths, recovered, active, who_region, reported_at)) AS d1
           FROM case_series GROUP BY uuid),
w AS (SELECT country, count(*) AS row_count FROM country_facts GROUP BY country),
wd AS (SELECT country, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM country_facts) GROUP BY country),
sd AS (SELECT uuid, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM case_series) GROUP BY uuid)
SELECT 'case_series' AS table_name, CAST(s.uuid AS VARCHAR) AS key_value, CAST(s.row_count AS BIGINT) AS row_count,
       CAST(sd.distinct_rows AS BIGINT) AS distinct_rows
FROM s JOIN sd ON s.uuid IS NOT DISTINCT FROM sd.uuid WHERE s.uuid IS NULL OR s.row_count > 1
UNION ALL
SELECT 'country_facts', w.country, w.row_count, wd.distinct_rows
FROM w JOIN wd ON w.country IS NOT DISTINCT FROM wd.country WHERE w.country IS NULL OR w.row_count > 1
