-- Deals failing any validation flag.
WITH d AS (
  SELECT d.*, min(id) OVER (PARTITION BY item_url, deal_ts, price) AS first_id,
         EXISTS (SELECT 1 FROM market_items i WHERE i.url = d.item_url) AS known
  FROM deals d
), f AS (
  SELECT id,
         deal_ts IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00') AS sentinel_ts,
         deal_ts > TIMESTAMP '2026-12-01 00:00:00' AS future_ts,
         price <= 0 AS bad_price, quantity <= 0 AS bad_quantity,
         NOT known AS orphan, id > first_id AS "repeat"
  FROM d
)
SELECT * FROM f WHERE sentinel_ts OR future_ts OR bad_price OR bad_quantity OR orphan OR "repeat"
