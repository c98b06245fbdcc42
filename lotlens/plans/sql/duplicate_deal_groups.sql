-- Keys stored more than once, with the id that dedup keeps.
SELECT item_url, deal_ts, price, min(id) AS keep_id, count(*) AS n_rows
FROM deals GROUP BY item_url, deal_ts, price HAVING count(*) > 1
