-- Region and location keys per uuid.
SELECT uuid, substr(lower(who_region), 1, 3) AS who_id,
       lower(substr(country, 1, 2) || CAST(CAST(trunc(lat_) AS INTEGER) AS VARCHAR)
             || CAST(CAST(trunc(long_) AS INTEGER) AS VARCHAR)) AS pop_loc_id
FROM {series1}
