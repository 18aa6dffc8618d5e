-- The landed series equals the source.
SELECT * FROM case_series
