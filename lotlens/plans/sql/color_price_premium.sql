-- Median unit price per rarity tier relative to tier 1, for items sold in several tiers.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), c AS (
  SELECT v.*, k.sort_order AS tier FROM v LEFT JOIN colors k ON k.rgb =
    CASE WHEN lower(substr(trim(row_color, ' '), 1, 6)) = 'color:'
         THEN trim(split_part(substr(trim(row_color, ' '), strpos(trim(row_color, ' '), ':') + 1), ';', 1), ' ')
         ELSE trim(row_color, ' ') END
), e AS (
  SELECT * FROM c WHERE item_url IN (
    SELECT item_url FROM c GROUP BY item_url HAVING count(DISTINCT coalesce(tier, -1)) >= 2)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_url, tier ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY item_url, tier) AS n
  FROM e
), med AS (
  SELECT item_url, tier, n AS n_deals, unit_price AS median_unit_price FROM r
  WHERE rn = least(greatest(CAST(ceil(n * 0.5) AS BIGINT), 1), n)
)
SELECT a.item_url, a.tier, a.n_deals, a.median_unit_price, a.median_unit_price / b.median_unit_price AS premium
FROM med a LEFT JOIN med b ON b.item_url = a.item_url AND b.tier = 1
