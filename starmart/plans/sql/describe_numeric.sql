-- Count, mean, sample deviation, min, exact quartiles and max per numeric column.
WITH v AS (UNPIVOT (SELECT CAST(uuid AS DOUBLE) AS uuid, CAST(lat_ AS DOUBLE) AS lat_, CAST(long_ AS DOUBLE) AS long_,
                           CAST(confirmed AS DOUBLE) AS confirmed, CAST(deaths AS DOUBLE) AS deaths,
                           CAST(recovered AS DOUBLE) AS recovered, CAST(active AS DOUBLE) AS active FROM case_series)
           ON COLUMNS(*) INTO NAME "column" VALUE value)
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
