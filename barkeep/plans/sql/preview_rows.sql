-- First 50 rows of the seven-day price history by ticker, then date.
SELECT ticker, date, close FROM prices
WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 7 DAY AND DATE '2026-06-30'
ORDER BY ticker, date LIMIT 50
