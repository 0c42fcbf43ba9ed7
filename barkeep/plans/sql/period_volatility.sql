-- Sample standard deviation of full-history returns dated in the last 30 days.
WITH r AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM prices) t
  WHERE prev_close IS NOT NULL
)
SELECT ticker, stddev_samp(daily_return) AS volatility FROM r
WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'
GROUP BY ticker
