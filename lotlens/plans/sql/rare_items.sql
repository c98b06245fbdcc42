-- Rarity report after backfilling names from the item dimension.
WITH d AS (
  SELECT d.item_url, i.name, d.row_color, d.enchant_level
  FROM deals d LEFT JOIN market_items i ON i.url = d.item_url
), u AS (
  SELECT 'MultiColor' AS item_type, item_url, name, CAST(count(DISTINCT row_color) AS BIGINT) AS value
  FROM d GROUP BY item_url, name HAVING count(DISTINCT row_color) >= 2
  UNION ALL
  SELECT 'HighEnchant', item_url, name, CAST(max(enchant_level) AS BIGINT)
  FROM d WHERE enchant_level > 1 GROUP BY item_url, name
)
SELECT item_type, item_url, name, value,
       row_number() OVER (ORDER BY item_type DESC, value DESC, name ASC NULLS FIRST, item_url) AS position
FROM u
