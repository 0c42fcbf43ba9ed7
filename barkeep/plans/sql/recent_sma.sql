-- Filter to the last 30 days first, then a seven-bar average over kept rows.
SELECT ticker, date, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7
FROM prices
WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'
