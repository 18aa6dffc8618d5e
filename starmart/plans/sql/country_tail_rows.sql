-- The last five rows by uuid of the most frequent country, ascending.
SELECT CAST(row_number() OVER (ORDER BY uuid) AS INTEGER) AS position, *
FROM (SELECT * FROM case_series WHERE country = (
        SELECT country FROM case_series WHERE country IS NOT NULL
        GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
      ORDER BY uuid DESC LIMIT 5)
