-- One row per country, one column per month of the report period.
WITH p AS (SELECT country, lat_, long_, strftime(CAST(date AS DATE), '%Y-%m') AS month, max(confirmed) AS peak
           FROM case_series
           WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL AND date IS NOT NULL
             AND CAST(date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2021-03-31'
           GROUP BY 1, 2, 3, 4),
t AS (SELECT country, month, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total FROM p GROUP BY 1, 2)
SELECT country,
  max(CASE WHEN month = '2020-01' THEN total END) AS m2020_01, max(CASE WHEN month = '2020-02' THEN total END) AS m2020_02,
  max(CASE WHEN month = '2020-03' THEN total END) AS m2020_03, max(CASE WHEN month = '2020-04' THEN total END) AS m2020_04,
  max(CASE WHEN month = '2020-05' THEN total END) AS m2020_05, max(CASE WHEN month = '2020-06' THEN total END) AS m2020_06,
  max(CASE WHEN month = '2020-07' THEN total END) AS m2020_07, max(CASE WHEN month = '2020-08' THEN total END) AS m2020_08,
  max(CASE WHEN month = '2020-09' THEN total END) AS m2020_09, max(CASE WHEN month = '2020-10' THEN total END) AS m2020_10,
  max(CASE WHEN month = '2020-11' THEN total END) AS m2020_11, max(CASE WHEN month = '2020-12' THEN total END) AS m2020_12,
  max(CASE WHEN month = '2021-01' THEN total END) AS m2021_01, max(CASE WHEN month = '2021-02' THEN total END) AS m2021_02,
  max(CASE WHEN month = '2021-03' THEN total END) AS m2021_03
FROM t GROUP BY country
