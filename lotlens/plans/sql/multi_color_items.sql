-- (item_url, name) groups sold in two or more distinct colours.
SELECT item_url, name, count(DISTINCT row_color) AS color_count
FROM deals GROUP BY item_url, name HAVING count(DISTINCT row_color) >= 2
