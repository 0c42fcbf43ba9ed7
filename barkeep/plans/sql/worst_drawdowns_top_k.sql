-- The ten deepest whole-history drawdowns, numbered.
WITH p AS (
  SELECT ticker, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices
), m AS (
  SELECT ticker, min(CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END) AS max_drawdown
  FROM p GROUP BY ticker
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY max_drawdown, ticker) AS INTEGER) AS rank, ticker, max_drawdown
  FROM m WHERE max_drawdown IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
