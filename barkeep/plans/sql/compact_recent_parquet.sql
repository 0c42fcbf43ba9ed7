-- All columns of the last 90 days (91 calendar days) of prices.
SELECT * FROM prices WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'
