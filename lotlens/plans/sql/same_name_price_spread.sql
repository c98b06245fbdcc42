-- Spread of per-url median unit prices among urls sharing a name.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM v
), med AS (
  SELECT item_url, unit_price AS m FROM r WHERE rn = least(greatest(CAST(ceil(n * 0.5) AS BIGINT), 1), n)
)
SELECT i.name, count(*) AS n_urls, count(med.m) AS n_traded, min(med.m) AS low_median,
       max(med.m) AS high_median, max(med.m) / min(med.m) AS spread
FROM market_items i LEFT JOIN med ON med.item_url = i.url
GROUP BY i.name HAVING count(*) >= 2
