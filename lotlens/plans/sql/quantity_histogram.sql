-- Trailing-day deals per item and lot size.
SELECT item_url, quantity, count(*) AS n_deals
FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
GROUP BY item_url, quantity
