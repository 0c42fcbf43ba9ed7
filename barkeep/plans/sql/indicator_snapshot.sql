-- Latest indicator values of every ticker over rows dated up to the day.
WITH b AS (SELECT * FROM prices WHERE date <= DATE '2026-06-30'),
base AS (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM b
), dd AS (
  SELECT *, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END AS drawdown FROM base
), m AS (
  SELECT *, min(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
  FROM dd
), r AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM base WHERE prev_close IS NOT NULL
), v AS (
  SELECT ticker, date, daily_return,
         stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
  FROM r
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM m) t WHERE rn = 1
)
SELECT l.ticker, l.date, l.close, v.daily_return, l.sma_7, l.sma_20, v.vol_20, l.peak, l.drawdown, l.max_drawdown
FROM last l LEFT JOIN v ON v.ticker = l.ticker AND v.date = l.date
