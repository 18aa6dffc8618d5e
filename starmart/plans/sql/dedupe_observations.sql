-- One row per location and day, latest arrival wins.
SELECT country, province, lat_, long_, day, uuid, confirmed, deaths, recovered, active, reported_at
FROM {counting}
