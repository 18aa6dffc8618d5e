-- Countries ranked within each yyyy-MM month by the month's summed location peaks.
WITH p AS (SELECT country, lat_, long_, strftime(CAST(date AS DATE), '%Y-%m') AS month,
                  max(confirmed) AS peak FROM case_series
           WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL AND date IS NOT NULL
           GROUP BY 1, 2, 3, 4),
t AS (SELECT month, country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS month_total FROM p GROUP BY 1, 2)
SELECT month, country, month_total,
       CAST(rank() OVER (PARTITION BY month ORDER BY month_total DESC) AS INTEGER) AS rank
FROM t
