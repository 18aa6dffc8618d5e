-- Country totals of matched countries summed by continent.
WITH t AS (
  SELECT country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed
  FROM (SELECT country, lat_, long_, max(confirmed) AS peak FROM case_series
        WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
        GROUP BY country, lat_, long_) GROUP BY country)
SELECT l.continent, count(*) AS countries, CAST(sum(t.total_confirmed) AS BIGINT) AS total_confirmed
FROM t JOIN {lookup} l ON t.country = l.country GROUP BY l.continent
