-- The exported result read back: the rows of the seven-day price history.
SELECT ticker, date, close FROM prices
WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 7 DAY AND DATE '2026-06-30'
