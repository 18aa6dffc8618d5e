-- Country, continent and 2020 population text of every stored row.
SELECT country, continent, population_2020 AS population FROM country_facts
