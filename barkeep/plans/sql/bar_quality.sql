-- Per ticker: bars, date span, weekend bars, zero-filled prices, NULL closes
-- and Monday-to-Friday dates without a bar between the first and last bar.
WITH a AS (
  SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE isodow(date) >= 6) AS weekend_bars,
         count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS zero_price_bars,
         count(*) FILTER (WHERE close IS NULL) AS null_close_bars,
         count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_bars
  FROM prices GROUP BY ticker
), cal AS (
  SELECT a.ticker, count(*) AS weekdays
  FROM a, generate_series(a.first_date, a.last_date, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5 GROUP BY a.ticker
)
SELECT a.ticker, a.bars, a.first_date, a.last_date, a.weekend_bars, a.zero_price_bars,
       a.null_close_bars, coalesce(cal.weekdays, 0) - a.weekday_bars AS missing_weekdays
FROM a LEFT JOIN cal ON cal.ticker = a.ticker
