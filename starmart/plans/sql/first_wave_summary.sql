-- First run of case days with gaps of at most 14 days, from each country's daily new cases.
WITH new AS (
  SELECT country, day, confirmed - coalesce(lag(confirmed) OVER p, CASE WHEN row_number() OVER p = 1 THEN 0 END) AS n
  FROM {counting} WINDOW p AS (PARTITION BY country, province, lat_, long_ ORDER BY day)),
daily AS (SELECT country, day, CAST(sum(n) AS BIGINT) AS n FROM new GROUP BY 1, 2),
cases AS (SELECT *, lead(day) OVER (PARTITION BY country ORDER BY day) AS next FROM daily WHERE n > 0),
waves AS (SELECT country, min(day) AS wave_start, min(day) FILTER (next IS NULL OR next - day > 14) AS wave_end FROM cases GROUP BY 1)
SELECT w.*, (SELECT day FROM cases c WHERE c.country = w.country AND day <= wave_end ORDER BY n DESC, day LIMIT 1) AS peak_day,
  (SELECT max(n) FROM cases c WHERE c.country = w.country AND day <= wave_end) AS peak_new_cases,
  (SELECT CAST(sum(n) AS BIGINT) FROM daily d WHERE d.country = w.country AND day BETWEEN wave_start AND wave_end) AS new_cases
FROM waves w
