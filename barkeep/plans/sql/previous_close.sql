-- Each ticker's latest bar strictly before the day, close as stored.
SELECT ticker, date, close FROM (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
  FROM prices WHERE date < DATE '2026-06-30'
) t WHERE rn = 1
