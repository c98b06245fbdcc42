-- Exact nearest-rank 90th percentile of trailing-day unit prices per item.
WITH recent AS (
  SELECT id, item_url, price / quantity AS unit_price
  FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price, id) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM recent
)
SELECT item_url, n AS n_deals, unit_price AS percentile_price
FROM ranked WHERE rn = least(greatest(CAST(ceil(n * 0.9) AS BIGINT), 1), n)
