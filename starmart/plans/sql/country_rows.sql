-- Every row of the most frequent country.
SELECT * FROM case_series WHERE country = (
  SELECT country FROM case_series WHERE country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
