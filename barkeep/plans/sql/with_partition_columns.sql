-- Year, month, day and storage directory derived from each bar's date.
SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       'prices/ticker=' || ticker || '/year=' || lpad(CAST(year(date) AS VARCHAR), 4, '0')
         || '/month=' || lpad(CAST(month(date) AS VARCHAR), 2, '0')
         || '/day=' || lpad(CAST(day(date) AS VARCHAR), 2, '0') AS path
FROM prices
