-- The written interchange folder read back equals prices row for row.
SELECT * FROM prices
