-- Closes of the last 60 days with the change since the first close in range.
WITH k AS (
  SELECT ticker, date, close,
         first_value(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_close
  FROM prices WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 60 DAY AND DATE '2026-06-30'
)
SELECT ticker, date, close,
       CASE WHEN first_close = 0 THEN NULL ELSE close / first_close - 1 END AS change
FROM k
