-- Country sums of counting rows per day.
SELECT country, day, count(*) AS locations, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(active) AS BIGINT) AS active
FROM {counting} GROUP BY country, day
