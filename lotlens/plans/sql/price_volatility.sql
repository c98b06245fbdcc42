-- Sample standard deviation of day-to-day log returns of each item's daily close.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), c AS (
  SELECT item_url, CAST(deal_ts AS DATE) AS day, first(unit_price ORDER BY deal_ts DESC, id DESC) AS close
  FROM v GROUP BY item_url, CAST(deal_ts AS DATE)
), r AS (
  SELECT *, ln(close / lag(close) OVER (PARTITION BY item_url ORDER BY day)) AS ret FROM c
)
SELECT item_url, count(*) AS n_days, count(ret) AS n_returns,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM r GROUP BY item_url
