-- Sample standard deviation of the last twenty return rows.
WITH r AS (
  SELECT ticker, date, close, prev_close,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM prices) t
  WHERE prev_close IS NOT NULL
)
SELECT ticker, date, close,
       stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
FROM r
