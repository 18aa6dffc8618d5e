-- Each location's counting row on its latest day.
SELECT country, province, lat_, long_, day, uuid, confirmed, deaths, recovered, active, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY country, province, lat_, long_ ORDER BY day DESC) AS _r
      FROM {counting}) WHERE _r = 1
