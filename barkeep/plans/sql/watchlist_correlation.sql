-- Rolling sixty-shared-date correlation for pairs that share a watchlist.
WITH w AS (
  SELECT DISTINCT watchlist_id,
         upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
), wl AS (SELECT * FROM w WHERE ticker <> ''),
r AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM prices) t
  WHERE prev_close IS NOT NULL
), v AS (SELECT * FROM r WHERE daily_return IS NOT NULL),
pair_list AS (
  SELECT DISTINCT a.ticker AS ticker1, b.ticker AS ticker2
  FROM wl a JOIN wl b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
), pairs AS (
  SELECT a.ticker AS ticker1, b.ticker AS ticker2, a.date, a.daily_return AS x, b.daily_return AS y
  FROM v a JOIN v b ON a.date = b.date AND a.ticker < b.ticker
  JOIN pair_list pl ON pl.ticker1 = a.ticker AND pl.ticker2 = b.ticker
), w2 AS (
  SELECT ticker1, ticker2, date,
         covar_samp(x, y) OVER f AS c, stddev_samp(x) OVER f AS sx, stddev_samp(y) OVER f AS sy
  FROM pairs
  WINDOW f AS (PARTITION BY ticker1, ticker2 ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), corr AS (
  SELECT ticker1, ticker2, date, c / (sx * sy) AS correlation_60d
  FROM w2 WHERE c IS NOT NULL AND sx > 0 AND sy > 0
)
SELECT * FROM corr
