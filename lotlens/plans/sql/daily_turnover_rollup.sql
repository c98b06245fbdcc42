-- Deals, units and turnover per (day, item), per day, and in total.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
)
SELECT CASE grouping(CAST(deal_ts AS DATE), item_url) WHEN 0 THEN 'item_day' WHEN 1 THEN 'day' ELSE 'total' END
         AS level,
       CAST(deal_ts AS DATE) AS day, item_url, count(*) AS n_deals, CAST(sum(quantity) AS BIGINT) AS units,
       sum(price) AS turnover
FROM v GROUP BY ROLLUP (CAST(deal_ts AS DATE), item_url)
