-- Every per-ticker indicator for every bar over full history.
WITH base AS (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices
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
)
SELECT m.ticker, m.date, CAST(year(m.date) AS INTEGER) AS year, m.close,
       CASE WHEN v.ticker IS NULL THEN NULL ELSE m.prev_close END AS prev_close,
       v.daily_return, m.sma_7, m.sma_20, v.vol_20, m.peak, m.drawdown, m.max_drawdown
FROM m LEFT JOIN v ON v.ticker = m.ticker AND v.date = m.date
