-- Daily low, high, mean and last recorded ask per item name.
SELECT item_name, CAST(ts AS DATE) AS day, count(*) AS n_snapshots, min(price) AS low_price,
       max(price) AS high_price, avg(price) AS avg_price, first(price ORDER BY ts DESC, id DESC) AS last_price
FROM price_snapshots WHERE ts IS NOT NULL AND price > 0
GROUP BY item_name, CAST(ts AS DATE)
