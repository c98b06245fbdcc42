-- Items whose deals carry two or more name values (NULL counts as one).
SELECT item_url,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n_names,
       count(*) FILTER (WHERE name IS NULL) AS n_null_name
FROM deals GROUP BY item_url
HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2
