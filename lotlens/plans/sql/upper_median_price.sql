-- Ask at 0-based position floor(n/2), NULL asks counted and sorted first.
WITH r AS (
  SELECT min_price, row_number() OVER (ORDER BY min_price ASC NULLS FIRST) - 1 AS k,
         count(*) OVER () AS n
  FROM market_items
)
SELECT (SELECT min_price FROM r WHERE k = n // 2) AS median_min_price
