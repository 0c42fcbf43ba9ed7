-- Partitions visible after repair: every distinct ticker/year/month/day.
SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM prices
