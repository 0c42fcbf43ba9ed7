-- Cleaned (watchlist, ticker) pairs: outer Unicode white space removed,
-- upper-cased, empty and repeated entries dropped.
SELECT DISTINCT watchlist_id, ticker FROM (
  SELECT watchlist_id,
         upper(regexp_replace(e, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ticker
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS e FROM watchlists WHERE symbols IS NOT NULL) s
) t WHERE ticker <> ''
