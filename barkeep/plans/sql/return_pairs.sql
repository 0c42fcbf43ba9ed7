-- Every unordered pair of tickers on the dates both have a non-NULL return.
WITH r AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM prices) t
  WHERE prev_close IS NOT NULL
), v AS (SELECT * FROM r WHERE daily_return IS NOT NULL)
SELECT a.ticker AS ticker1, b.ticker AS ticker2, a.date, a.daily_return AS return1, b.daily_return AS return2
FROM v a JOIN v b ON a.date = b.date AND a.ticker < b.ticker
