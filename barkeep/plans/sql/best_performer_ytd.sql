-- The ticker with the greatest summed return since 1 January.
WITH k AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM prices WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
), y AS (
  SELECT ticker, sum(CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END) AS ytd_return
  FROM k GROUP BY ticker
)
SELECT ticker, ytd_return FROM y ORDER BY ytd_return DESC NULLS LAST, ticker LIMIT 1
