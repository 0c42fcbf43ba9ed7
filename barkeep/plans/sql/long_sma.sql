-- Twenty-bar average over full history, then the last 90 days shown.
SELECT * FROM (
  SELECT ticker, date, close,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20
  FROM prices
) t WHERE date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'
