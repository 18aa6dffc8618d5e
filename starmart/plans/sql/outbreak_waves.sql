-- Runs of consecutive days with positive new confirmed.
WITH n AS (
  SELECT country, province, lat_, long_, day,
    CASE WHEN lag(day) OVER w IS NULL THEN CAST(confirmed AS BIGINT)
         ELSE CAST(confirmed AS BIGINT) - lag(confirmed) OVER w END AS nc
  FROM {counting} WINDOW w AS (PARTITION BY country, province, lat_, long_ ORDER BY day)),
p AS (SELECT *, (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY country, province, lat_, long_ ORDER BY day) AS isl
      FROM n WHERE nc > 0)
SELECT country, province, lat_, long_, min(day) AS wave_start, max(day) AS wave_end,
       CAST(count(*) AS INTEGER) AS days, CAST(sum(nc) AS BIGINT) AS new_cases
FROM p GROUP BY country, province, lat_, long_, isl
