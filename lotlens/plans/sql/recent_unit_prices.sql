-- Deals of the trailing day before 2026-12-01 00:00 (no upper bound), lot > 0, with unit price.
SELECT id, item_url, deal_ts, quantity, price / quantity AS unit_price
FROM deals
WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
