-- Each watchlist as an equally weighted basket: mean return per day, summed so far.
WITH w AS (
  SELECT DISTINCT watchlist_id,
         upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
), r AS (
  SELECT ticker, date, (close - prev_close) / nullif(prev_close, 0) AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM prices) t
), b AS (
  SELECT watchlist_id, date, count(*) AS members, avg(daily_return) AS basket_return
  FROM w JOIN r USING (ticker)
  WHERE ticker <> '' AND daily_return IS NOT NULL
  GROUP BY watchlist_id, date
)
SELECT watchlist_id, date, members, basket_return,
       sum(basket_return) OVER (PARTITION BY watchlist_id ORDER BY date) AS total_return
FROM b
