-- Winning change per uuid.
WITH u AS (SELECT DISTINCT * FROM series_updates)
SELECT uuid, change_id, change, changed_at, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) AS _r,
         count(*) OVER (PARTITION BY uuid) AS changes FROM u) WHERE _r = 1
