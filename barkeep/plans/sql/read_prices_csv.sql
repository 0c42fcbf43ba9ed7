-- A price folder in the interchange layout scans back to the same rows.
SELECT * FROM prices
