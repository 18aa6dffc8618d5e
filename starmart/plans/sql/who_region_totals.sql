-- Per region: locations and summed location peaks.
WITH r AS (SELECT DISTINCT who_region FROM case_series WHERE who_region IS NOT NULL),
p AS (SELECT who_region, country, lat_, long_, max(confirmed) AS peak FROM case_series
      WHERE who_region IS NOT NULL AND country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
      GROUP BY who_region, country, lat_, long_)
SELECT r.who_region, CAST(count(p.who_region) AS BIGINT) AS locations,
       CAST(coalesce(sum(p.peak), 0) AS BIGINT) AS total_confirmed
FROM r LEFT JOIN p ON r.who_region = p.who_region GROUP BY r.who_region
