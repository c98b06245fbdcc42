-- Deal history of watched items, newest first; an item without deals once.
WITH it AS (SELECT name, url FROM market_items WHERE name IN (SELECT name FROM watchlist))
SELECT it.name, it.url, d.id AS deal_id, d.deal_ts, d.price, d.quantity,
       row_number() OVER (PARTITION BY it.url ORDER BY d.deal_ts DESC NULLS LAST, d.id DESC) AS position
FROM it LEFT JOIN deals d ON d.item_url = it.url
