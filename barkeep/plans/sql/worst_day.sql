-- Lowest non-NULL daily return of each ticker, earliest date on ties.
WITH r AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM prices) t
  WHERE prev_close IS NOT NULL
)
SELECT ticker, date, daily_return FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY daily_return, date) AS rn
  FROM r WHERE daily_return IS NOT NULL
) t WHERE rn = 1
