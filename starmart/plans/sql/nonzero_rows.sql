-- Rows with non-zero confirmed, deaths or active.
SELECT * FROM case_series WHERE coalesce(confirmed <> 0 OR deaths <> 0 OR active <> 0, false)
