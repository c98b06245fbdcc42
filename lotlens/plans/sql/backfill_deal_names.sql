-- Every deal named from the item dimension by url; NULL without a match.
SELECT d.id, d.item_url, d.deal_ts, d.quantity, d.price, d.enchant_level, d.row_color, i.name
FROM deals d LEFT JOIN market_items i ON i.url = d.item_url
