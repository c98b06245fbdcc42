-- Valid deals priced above 5x or below 0.2x their item's median of the day.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), r AS (
  SELECT *, CAST(deal_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY item_url, CAST(deal_ts AS DATE) ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url, CAST(deal_ts AS DATE)) AS n
  FROM v
), med AS (
  SELECT item_url, day, unit_price AS day_median FROM r
  WHERE rn = least(greatest(CAST(ceil(n * 0.5) AS BIGINT), 1), n)
)
SELECT r.id, r.item_url, r.deal_ts, r.unit_price, med.day_median, r.unit_price / med.day_median AS ratio
FROM r JOIN med USING (item_url, day)
WHERE r.unit_price > 5 * med.day_median OR r.unit_price < 0.2 * med.day_median
