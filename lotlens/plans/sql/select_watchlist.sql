-- Items whose name equals a watched name exactly.
SELECT url, name FROM market_items WHERE name IN (SELECT name FROM watchlist)
