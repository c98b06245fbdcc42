-- Per item: ask with volume, time span, last and median unit price of its valid deals.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM v
), s AS (
  SELECT item_url, count(*) AS n_deals, CAST(sum(quantity) AS BIGINT) AS units,
         min(deal_ts) AS first_deal_ts, max(deal_ts) AS last_deal_ts,
         first(unit_price ORDER BY deal_ts DESC, id DESC) AS last_unit_price,
         max(CASE WHEN rn = least(greatest(CAST(ceil(n * 0.5) AS BIGINT), 1), n) THEN unit_price END)
           AS median_unit_price
  FROM r GROUP BY item_url
)
SELECT i.url, i.name, i.min_price, coalesce(s.n_deals, 0) AS n_deals, coalesce(s.units, 0) AS units,
       s.first_deal_ts, s.last_deal_ts, s.last_unit_price, s.median_unit_price,
       i.min_price / s.median_unit_price AS ask_to_median
FROM market_items i LEFT JOIN s ON s.item_url = i.url
