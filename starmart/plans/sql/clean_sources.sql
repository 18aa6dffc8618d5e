-- The series without province and arrival time, uuid renumbered in (reported_at, uuid) order.
SELECT country, lat_, long_, date, confirmed, deaths, recovered, active, who_region,
       row_number() OVER (ORDER BY reported_at ASC NULLS FIRST, uuid ASC NULLS FIRST) AS uuid
FROM case_series
