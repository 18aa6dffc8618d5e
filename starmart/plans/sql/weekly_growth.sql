-- Week-over-week growth of country totals, weeks starting Monday.
WITH p AS (SELECT country, lat_, long_, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start,
                  max(confirmed) AS peak FROM case_series
           WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL AND date IS NOT NULL
           GROUP BY 1, 2, 3, 4),
t AS (SELECT country, week_start, CAST(coalesce(sum(peak), 0) AS BIGINT) AS week_total FROM p GROUP BY 1, 2)
SELECT a.country, a.week_start, a.week_total,
       CASE WHEN b.week_total <> 0 THEN (a.week_total - b.week_total) / b.week_total END AS growth
FROM t a LEFT JOIN t b ON a.country = b.country AND b.week_start = a.week_start - INTERVAL 7 DAY
