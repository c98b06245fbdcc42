-- Hourly OHLC, volume, turnover and VWAP of unit prices per item (valid deals).
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
)
SELECT item_url, date_trunc('hour', deal_ts) AS hour, count(*) AS n_deals,
       CAST(sum(quantity) AS BIGINT) AS units, sum(price) AS turnover, sum(price) / sum(quantity) AS vwap,
       first(unit_price ORDER BY deal_ts, id) AS open, max(unit_price) AS high, min(unit_price) AS low,
       first(unit_price ORDER BY deal_ts DESC, id DESC) AS close
FROM v GROUP BY item_url, date_trunc('hour', deal_ts)
