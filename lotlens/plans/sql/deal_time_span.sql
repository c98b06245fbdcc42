-- Oldest and newest trailing-day deal per item.
SELECT item_url, min(deal_ts) AS first_deal_ts, max(deal_ts) AS last_deal_ts, count(*) AS n_deals
FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
GROUP BY item_url
