-- Days each country's total took to double up to its latest day.
WITH t AS (SELECT country, day, CAST(sum(confirmed) AS BIGINT) AS total FROM {counting} GROUP BY 1, 2),
l AS (SELECT country, day AS last_day, total AS last_total FROM (
        SELECT *, row_number() OVER (PARTITION BY country ORDER BY day DESC) AS _r FROM t) WHERE _r = 1),
h AS (SELECT l.country, max(t.day) AS half_day FROM l JOIN t ON l.country = t.country
      WHERE t.day < l.last_day AND t.total IS NOT NULL AND l.last_total > 0 AND t.total * 2 <= l.last_total
      GROUP BY l.country)
SELECT l.country, l.last_day, l.last_total, h.half_day,
       CAST(l.last_day - h.half_day AS INTEGER) AS doubling_days
FROM l LEFT JOIN h ON l.country = h.country
