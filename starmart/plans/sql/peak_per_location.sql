-- Highest confirmed per (country, lat_, long_), nulls in the place ignored.
SELECT country, lat_, long_, max(confirmed) AS peak_confirmed
FROM case_series
WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
GROUP BY country, lat_, long_
