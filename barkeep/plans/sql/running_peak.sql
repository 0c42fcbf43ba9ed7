-- Highest non-NULL close so far.
SELECT ticker, date, close,
       max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
FROM prices
