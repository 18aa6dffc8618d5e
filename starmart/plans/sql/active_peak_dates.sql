-- Day of each country's largest summed active, ties to the earliest.
WITH t AS (SELECT country, day, CAST(sum(active) AS BIGINT) AS active FROM {counting} GROUP BY 1, 2)
SELECT country, day AS peak_day, active AS peak_active FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY active DESC, day) AS _r
  FROM t WHERE active IS NOT NULL) WHERE _r = 1
