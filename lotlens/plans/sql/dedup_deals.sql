-- Lowest-id row per (item_url, deal_ts, price).
SELECT * FROM deals
QUALIFY row_number() OVER (PARTITION BY item_url, deal_ts, price ORDER BY id) = 1
