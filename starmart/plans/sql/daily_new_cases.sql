-- New cases and deaths against the previous counting row.
SELECT country, province, lat_, long_, day, confirmed,
  CASE WHEN lag(day) OVER w IS NULL THEN CAST(confirmed AS BIGINT)
       ELSE CAST(confirmed AS BIGINT) - lag(confirmed) OVER w END AS new_confirmed,
  CASE WHEN lag(day) OVER w IS NULL THEN CAST(deaths AS BIGINT)
       ELSE CAST(deaths AS BIGINT) - lag(deaths) OVER w END AS new_deaths
FROM {counting}
WINDOW w AS (PARTITION BY country, province, lat_, long_ ORDER BY day)
