-- Items slowest seller first.
SELECT url, name, liquidity,
       row_number() OVER (ORDER BY liquidity DESC NULLS LAST, url) AS position
FROM market_items
