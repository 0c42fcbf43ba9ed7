-- Per list, its ticker with the greatest year-to-date summed return.
WITH w AS (
  SELECT DISTINCT watchlist_id,
         upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
), wl AS (SELECT * FROM w WHERE ticker <> ''),
k AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM prices WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
), y AS (
  SELECT ticker, sum(CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END) AS ytd_return
  FROM k GROUP BY ticker
), c AS (
  SELECT wl.watchlist_id, y.ticker, y.ytd_return,
         row_number() OVER (PARTITION BY wl.watchlist_id ORDER BY y.ytd_return DESC NULLS LAST, y.ticker) AS rn
  FROM wl JOIN y ON y.ticker = wl.ticker
)
SELECT watchlist_id, ticker, ytd_return FROM c WHERE rn = 1
