-- Rows by days between observation and arrival.
SELECT CAST(CAST(reported_at AS DATE) - CAST(date AS DATE) AS INTEGER) AS delay_days, count(*) AS rows
FROM {series1} WHERE date IS NOT NULL GROUP BY 1
