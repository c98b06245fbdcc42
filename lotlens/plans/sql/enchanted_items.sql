-- (item_url, name) groups sold above enchant level 1, with the highest level.
SELECT item_url, name, max(enchant_level) AS max_enchant
FROM deals WHERE enchant_level > 1 GROUP BY item_url, name
