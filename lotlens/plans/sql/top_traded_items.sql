-- The 20 items with most valid deals.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), per AS (
  SELECT item_url, count(*) AS n_deals, CAST(sum(quantity) AS BIGINT) AS units FROM v GROUP BY item_url
)
SELECT item_url, n_deals, units, CAST(row_number() OVER (ORDER BY n_deals DESC, item_url) AS INTEGER) AS rank
FROM per ORDER BY n_deals DESC, item_url LIMIT 20
