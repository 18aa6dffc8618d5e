-- First stored lookup row per country.
SELECT * FROM {lookup}
