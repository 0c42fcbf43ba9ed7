-- Hold each ticker only after bars whose short average was above the long one, against always holding it.
WITH a AS (
  SELECT ticker, date, close, lag(close) OVER t AS prev_close,
         avg(close) OVER (t ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS short_avg,
         avg(close) OVER (t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS long_avg
  FROM prices WINDOW t AS (PARTITION BY ticker ORDER BY date)
), s AS (
  SELECT ticker, date, (close - prev_close) / nullif(prev_close, 0) AS r,
         coalesce(lag(short_avg - long_avg > 1e-9 * abs(long_avg)) OVER (PARTITION BY ticker ORDER BY date), false) AS held
  FROM a
), h AS (
  SELECT *, coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY date), false) AS held_before FROM s
)
SELECT ticker, count(*) FILTER (held) AS held_bars, count(*) FILTER (held AND NOT held_before) AS entries,
       coalesce(sum(r) FILTER (held), 0) AS strategy_return, coalesce(sum(r), 0) AS hold_return
FROM h GROUP BY ticker
