-- Continent and population text per matched uuid.
SELECT s.uuid, s.country, l.continent, l.population_2020
FROM {series1} s JOIN {lookup} l ON s.country = l.country
