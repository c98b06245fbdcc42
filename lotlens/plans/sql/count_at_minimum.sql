-- The lowest ask and how many items hold it.
SELECT min(min_price) AS min_min_price,
       count(*) FILTER (WHERE min_price = (SELECT min(min_price) FROM market_items)) AS n_at_min
FROM market_items
