-- Worst drawdown over each ticker's whole history.
WITH p AS (
  SELECT ticker, date, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices
)
SELECT ticker, min(CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END) AS max_drawdown
FROM p GROUP BY ticker
