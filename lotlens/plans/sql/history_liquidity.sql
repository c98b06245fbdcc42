-- Hours since an item's 200th most recent deal (at or before 2026-12-01 00:00), capped at 24.
WITH d AS (
  SELECT item_url, deal_ts,
         row_number() OVER (PARTITION BY item_url ORDER BY deal_ts DESC, id DESC) AS k,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM deals WHERE deal_ts <= TIMESTAMP '2026-12-01 00:00:00'
)
SELECT i.url, coalesce(max(d.n), 0) AS n_deals,
       coalesce(least(max(CASE WHEN d.k = 200
            THEN (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(d.deal_ts)) / 3600000000.0 END), 24.0), 24.0)
         AS liquidity
FROM market_items i LEFT JOIN d ON d.item_url = i.url
GROUP BY i.url
