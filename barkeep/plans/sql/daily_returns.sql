-- Return of each bar against the ticker's previous bar; rows without a
-- previous close dropped.
SELECT ticker, date, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
FROM (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
  FROM prices
) t
WHERE prev_close IS NOT NULL
