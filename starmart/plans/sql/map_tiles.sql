WITH places AS (
  SELECT country, lat_, long_, max(confirmed) AS peak, min(CASE WHEN confirmed > 0 THEN CAST(date AS DATE) END) AS first
  FROM case_series WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL GROUP BY ALL),
levels AS (SELECT CAST(range AS INTEGER) AS zoom, 2 ** range AS n FROM range(9)),
tiles AS (
  SELECT zoom, CAST(greatest(0, least(n - 1, floor(n * (CAST(long_ AS DOUBLE) + 180) / 360))) AS INTEGER) AS x,
    CAST(greatest(0, least(n - 1, floor(n * (1 - asinh(tan(radians(greatest(-85.0511, least(85.0511, CAST(lat_ AS DOUBLE)))))) / pi()) / 2))) AS INTEGER) AS y,
    peak, first
  FROM places, levels)
SELECT zoom, x, y, count(*) AS locations, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed, min(first) AS first_case_day FROM tiles GROUP BY zoom, x, y
