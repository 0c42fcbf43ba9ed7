-- Greatest summed return in the Monday-to-Sunday week before the day's week.
WITH k AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM prices
  WHERE date BETWEEN CAST(date_trunc('week', DATE '2026-06-30') - INTERVAL 7 DAY AS DATE)
                 AND CAST(date_trunc('week', DATE '2026-06-30') - INTERVAL 1 DAY AS DATE)
), s AS (
  SELECT ticker, sum(CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END) AS period_return
  FROM k GROUP BY ticker
)
SELECT ticker, period_return FROM s ORDER BY period_return DESC NULLS LAST, ticker LIMIT 1
