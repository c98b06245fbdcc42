-- Per watched name: matching urls and the url with the lowest positive ask (ties by url).
WITH w AS (SELECT DISTINCT name FROM watchlist),
m AS (SELECT w.name, i.url, i.min_price FROM w LEFT JOIN market_items i ON i.name = w.name),
best AS (
  SELECT name, url, min_price, row_number() OVER (PARTITION BY name ORDER BY min_price, url) AS k
  FROM m WHERE min_price > 0
)
SELECT m.name, count(m.url) AS n_urls, b.url AS best_url, b.min_price AS best_ask
FROM m LEFT JOIN best b ON b.name = m.name AND b.k = 1
GROUP BY m.name, b.url, b.min_price
