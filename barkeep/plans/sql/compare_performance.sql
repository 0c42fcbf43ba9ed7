-- Month-to-date first and last close, summed and compounded return.
WITH k AS (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn_first,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn_last
  FROM prices WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), a AS (
  SELECT ticker,
         max(CASE WHEN rn_first = 1 THEN close END) AS first_close,
         max(CASE WHEN rn_last = 1 THEN close END) AS last_close,
         sum(CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END) AS period_return
  FROM k GROUP BY ticker
)
SELECT ticker, first_close, last_close, period_return,
       CASE WHEN first_close = 0 THEN NULL ELSE last_close / first_close - 1 END AS compound_return
FROM a
