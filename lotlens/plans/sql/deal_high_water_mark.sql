-- Latest deal time per item, plus one global row (none for an empty table).
SELECT 'item' AS scope, item_url, max(deal_ts) AS mark FROM deals GROUP BY item_url
UNION ALL
SELECT 'global' AS scope, NULL AS item_url, max(deal_ts) AS mark FROM deals HAVING count(*) > 0
