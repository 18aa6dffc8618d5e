-- Conformed rows.
SELECT * FROM {conformed}
