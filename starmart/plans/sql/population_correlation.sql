-- Pearson correlation over matched countries of population and summed peaks.
WITH c AS {conformed},
y AS (SELECT country, sum(peak) AS y FROM (
        SELECT country, lat_, long_, max(confirmed) AS peak FROM c
        WHERE lat_ IS NOT NULL AND long_ IS NOT NULL GROUP BY 1, 2, 3) GROUP BY country),
x AS (SELECT country, CASE WHEN regexp_full_match(regexp_replace(population_2020, '^\s+|\s+$', '', 'g'), '[0-9]+')
        THEN TRY_CAST(regexp_replace(population_2020, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x FROM {lookup}),
xy AS (SELECT x.x, CAST(y.y AS DOUBLE) AS y FROM y JOIN x ON y.country = x.country
       WHERE x.x IS NOT NULL AND y.y IS NOT NULL)
SELECT count(*) AS countries,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM xy
