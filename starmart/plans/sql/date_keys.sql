-- Date key and parts per uuid.
SELECT uuid, strftime(CAST(date AS DATE), '%Y%m%d') AS date_id, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM {series1}
