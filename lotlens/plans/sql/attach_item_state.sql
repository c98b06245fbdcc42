-- Each deal with its item's ask and last refresh time.
SELECT d.id, d.item_url, i.min_price, i.last_updated
FROM deals d LEFT JOIN market_items i ON i.url = d.item_url
