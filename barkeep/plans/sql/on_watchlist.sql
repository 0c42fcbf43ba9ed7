-- Price rows whose ticker is on at least one cleaned watchlist.
WITH w AS (
  SELECT DISTINCT upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
)
SELECT * FROM prices p WHERE p.ticker IN (SELECT ticker FROM w WHERE ticker <> '')
