-- Snapshots whose ask fell by at least 10% since the name's previous snapshot.
WITH s AS (
  SELECT *, lag(price) OVER (PARTITION BY item_name ORDER BY ts, id) AS prev_price
  FROM price_snapshots WHERE ts IS NOT NULL AND price > 0
)
SELECT id, item_name, ts, prev_price, price, 100 * (1 - price / prev_price) AS drop_pct
FROM s WHERE prev_price IS NOT NULL AND price <= 0.9 * prev_price
