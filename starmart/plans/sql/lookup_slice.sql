-- Lookup rows at zero-based stored positions 50..99.
SELECT * FROM (SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, * FROM country_facts)
WHERE position BETWEEN 50 AND 99
