-- Country values of filtered rows with no exact lookup match.
SELECT s.country, count(*) AS rows
FROM {series1} s LEFT JOIN {lookup} l ON s.country = l.country
WHERE coalesce(s.confirmed <> 0 OR s.deaths <> 0 OR s.active <> 0, false) AND l.country IS NULL
GROUP BY s.country
