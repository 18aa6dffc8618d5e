-- Summed location peaks per region and country, and their share of the region's sum.
WITH peaks AS (
  SELECT lower(trim(who_region)) AS who_region, country, lat_, long_, max(confirmed) AS peak
  FROM case_series WHERE who_region IS NOT NULL AND country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
  GROUP BY 1, 2, 3, 4),
totals AS (SELECT who_region, country, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_confirmed FROM peaks GROUP BY 1, 2)
SELECT *, CAST(sum(total_confirmed) OVER r AS BIGINT) AS region_total,
       total_confirmed / nullif(sum(total_confirmed) OVER r, 0) AS share
FROM totals WINDOW r AS (PARTITION BY who_region)
