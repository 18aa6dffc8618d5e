-- Rows breaking each load rule.
WITH l AS (SELECT DISTINCT country FROM country_facts),
s AS (SELECT c.*, l.country IS NOT NULL AS matched FROM case_series c LEFT JOIN l ON c.country = l.country)
SELECT 'repeated_uuid' AS rule, CAST(count(*) - count(DISTINCT uuid) AS BIGINT) AS violating_rows FROM case_series
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM s
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM s
UNION ALL SELECT 'text_over_50', count(*) FILTER (WHERE greatest(coalesce(length(country), 0),
  coalesce(length(province), 0), coalesce(length(who_region), 0)) > 50) FROM s
UNION ALL SELECT 'negative_measure', count(*) FILTER (WHERE coalesce(confirmed < 0 OR deaths < 0
  OR recovered < 0 OR active < 0, false)) FROM s
UNION ALL SELECT 'active_mismatch', count(*) FILTER (WHERE confirmed IS NOT NULL AND deaths IS NOT NULL
  AND recovered IS NOT NULL AND active IS NOT NULL AND active <> confirmed - deaths - recovered) FROM s
UNION ALL SELECT 'dropped_by_filter', count(*) FILTER (WHERE NOT coalesce(confirmed <> 0 OR deaths <> 0
  OR active <> 0, false)) FROM s
UNION ALL SELECT 'unmatched_country', count(*) FILTER (WHERE NOT matched) FROM s
