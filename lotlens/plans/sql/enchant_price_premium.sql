-- Median unit price per enchant level relative to level 1, for items sold enchanted.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), e AS (
  SELECT * FROM v WHERE item_url IN (SELECT item_url FROM v WHERE enchant_level > 1)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_url, enchant_level ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url, enchant_level) AS n
  FROM e
), med AS (
  SELECT item_url, enchant_level, n AS n_deals, unit_price AS median_unit_price FROM r
  WHERE rn = least(greatest(CAST(ceil(n * 0.5) AS BIGINT), 1), n)
)
SELECT a.item_url, a.enchant_level, a.n_deals, a.median_unit_price,
       a.median_unit_price / b.median_unit_price AS premium
FROM med a LEFT JOIN med b ON b.item_url = a.item_url AND b.enchant_level = 1
