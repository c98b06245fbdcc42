-- Trailing-day deals within 0.01 of their item's 90th-percentile unit price.
WITH recent AS (
  SELECT id, item_url, deal_ts, quantity, price / quantity AS unit_price
  FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price, id) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM recent
), pct AS (
  SELECT item_url, unit_price AS percentile_price FROM ranked
  WHERE rn = least(greatest(CAST(ceil(n * 0.9) AS BIGINT), 1), n)
)
SELECT r.id, r.item_url, r.deal_ts, r.quantity, r.unit_price, p.percentile_price
FROM recent r JOIN pct p USING (item_url)
WHERE abs(r.unit_price - p.percentile_price) < 0.01
