-- Liquidity range and ask min, max, mean and upper median of the item dimension.
WITH r AS (
  SELECT min_price, row_number() OVER (ORDER BY min_price ASC NULLS FIRST) - 1 AS k,
         count(*) OVER () AS n
  FROM market_items
)
SELECT min(liquidity) AS min_liquidity, max(liquidity) AS max_liquidity,
       min(min_price) AS min_min_price, max(min_price) AS max_min_price, avg(min_price) AS avg_min_price,
       (SELECT min_price FROM r WHERE k = n // 2) AS median_min_price
FROM market_items
