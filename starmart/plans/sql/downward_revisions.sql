-- Counting rows below the previous counting row's confirmed.
SELECT country, province, lat_, long_, day, previous_day, previous_confirmed, confirmed,
       CAST(previous_confirmed AS BIGINT) - confirmed AS drop
FROM (SELECT *, lag(day) OVER w AS previous_day, lag(confirmed) OVER w AS previous_confirmed
      FROM {counting} WINDOW w AS (PARTITION BY country, province, lat_, long_ ORDER BY day))
WHERE confirmed < previous_confirmed
