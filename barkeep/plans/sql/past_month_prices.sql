-- Full bars from one calendar month back (day clamped) through the day.
SELECT * FROM prices
WHERE date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 1 MONTH AS DATE) AND DATE '2026-06-30'
