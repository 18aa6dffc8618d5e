-- The series with the winning change per uuid applied.
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) AS _r
                          FROM series_updates) WHERE _r = 1),
b AS {series1}
SELECT coalesce(b.uuid, u.uuid) AS uuid,
  CASE WHEN u.uuid IS NULL THEN b.province ELSE u.province END AS province,
  CASE WHEN u.uuid IS NULL THEN b.country ELSE u.country END AS country,
  CASE WHEN u.uuid IS NULL THEN b.lat_ ELSE u.lat_ END AS lat_,
  CASE WHEN u.uuid IS NULL THEN b.long_ ELSE u.long_ END AS long_,
  CASE WHEN u.uuid IS NULL THEN b.date ELSE u.date END AS date,
  CASE WHEN u.uuid IS NULL THEN b.confirmed ELSE u.confirmed END AS confirmed,
  CASE WHEN u.uuid IS NULL THEN b.deaths ELSE u.deaths END AS deaths,
  CASE WHEN u.uuid IS NULL THEN b.recovered ELSE u.recovered END AS recovered,
  CASE WHEN u.uuid IS NULL THEN b.active ELSE u.active END AS active,
  CASE WHEN u.uuid IS NULL THEN b.who_region ELSE u.who_region END AS who_region,
  b.reported_at
FROM b FULL JOIN u ON b.uuid = u.uuid
WHERE u.change IS NULL OR u.change <> 'delete'
