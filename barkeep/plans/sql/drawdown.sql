-- Drawdown from the running peak and its running minimum.
WITH p AS (
  SELECT ticker, date, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices
), d AS (
  SELECT *, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END AS drawdown FROM p
)
SELECT ticker, date, close, peak, drawdown,
       min(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
FROM d
