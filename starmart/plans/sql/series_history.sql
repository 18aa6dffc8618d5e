-- Stored rows and their changes as versions, each valid until the next entry.
WITH entries AS (
  SELECT uuid, NULL::BIGINT AS change_id, '' AS change, reported_at AS since, province, country, lat_, long_, date,
         confirmed, deaths, recovered, active, who_region FROM {series1}
  UNION ALL SELECT uuid, change_id, change, changed_at, province, country, lat_, long_, date,
         confirmed, deaths, recovered, active, who_region FROM (SELECT DISTINCT * FROM series_updates)),
timed AS (SELECT *, lead(since) OVER (PARTITION BY uuid ORDER BY change_id IS NOT NULL, since, change_id) AS valid_to FROM entries)
SELECT uuid, CAST(row_number() OVER (PARTITION BY uuid ORDER BY change_id IS NOT NULL, since, change_id) AS INTEGER) AS version,
       change_id, since AS valid_from, valid_to, province, country, lat_, long_, date, confirmed, deaths, recovered, active, who_region
FROM timed WHERE change <> 'delete'
