-- Items with no trailing-day deal.
SELECT url, name FROM market_items i
WHERE NOT EXISTS (SELECT 1 FROM deals d WHERE d.item_url = i.url
                  AND d.deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND d.quantity > 0)
