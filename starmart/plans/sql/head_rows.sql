-- The five rows with the smallest uuid.
SELECT CAST(row_number() OVER (ORDER BY uuid) AS INTEGER) AS position, *
FROM (SELECT * FROM case_series ORDER BY uuid LIMIT 5)
