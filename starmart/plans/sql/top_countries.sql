-- Five largest country totals, ties to the smallest name.
WITH t AS (
  SELECT country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed
  FROM (SELECT country, lat_, long_, max(confirmed) AS peak FROM case_series
        WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
        GROUP BY country, lat_, long_)
  GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY total_confirmed DESC, country) AS INTEGER) AS rank,
       country, total_confirmed
FROM t ORDER BY total_confirmed DESC, country LIMIT 5
