-- Every list entry with its ticker's latest indicator snapshot (NULLs if none).
WITH w AS (
  SELECT DISTINCT watchlist_id,
         upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
), wl AS (SELECT * FROM w WHERE ticker <> ''),
base AS (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices WHERE date <= DATE '2026-06-30'
), dd AS (
  SELECT *, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END AS drawdown FROM base
), m AS (
  SELECT *, min(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
  FROM dd
), r AS (
  SELECT ticker, date, CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM base WHERE prev_close IS NOT NULL
), v AS (
  SELECT ticker, date, daily_return,
         stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
  FROM r
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM m) t WHERE rn = 1
), snap AS (
  SELECT l.ticker, l.date, l.close, v.daily_return, l.sma_20, v.vol_20, l.drawdown, l.max_drawdown
  FROM last l LEFT JOIN v ON v.ticker = l.ticker AND v.date = l.date
)
SELECT wl.watchlist_id, wl.ticker, s.date, s.close, s.daily_return, s.sma_20, s.vol_20, s.drawdown, s.max_drawdown
FROM wl LEFT JOIN snap s ON s.ticker = wl.ticker
