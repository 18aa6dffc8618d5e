-- The series as CSV round-trips it: empty text comes back as null.
SELECT uuid, nullif(province, '') AS province, nullif(country, '') AS country, lat_, long_, date,
       confirmed, deaths, recovered, active, nullif(who_region, '') AS who_region, reported_at
FROM case_series
