-- Per traded (item, hour): nearest-rank 90th percentile over [hour + 1h - 24h, hour + 1h).
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), h AS (SELECT DISTINCT item_url, date_trunc('hour', deal_ts) AS hour FROM v),
w AS (
  SELECT h.item_url, h.hour, v.unit_price
  FROM h JOIN v ON v.item_url = h.item_url
   AND v.deal_ts >= h.hour + INTERVAL 1 HOUR - INTERVAL 24 HOUR AND v.deal_ts < h.hour + INTERVAL 1 HOUR
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_url, hour ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url, hour) AS n
  FROM w
)
SELECT item_url, hour, n AS n_deals, unit_price AS p90
FROM r WHERE rn = least(greatest(CAST(ceil(n * 0.9) AS BIGINT), 1), n)
