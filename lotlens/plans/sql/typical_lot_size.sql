-- Most frequent lot size among an item's band deals; ties to the lot met first by (unit_price, id).
WITH recent AS (
  SELECT id, item_url, quantity, price / quantity AS unit_price
  FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price, id) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM recent
), pct AS (
  SELECT item_url, unit_price AS percentile_price FROM ranked
  WHERE rn = least(greatest(CAST(ceil(n * 0.9) AS BIGINT), 1), n)
), band AS (
  SELECT r.item_url, r.quantity, r.rn FROM ranked r JOIN pct p USING (item_url)
  WHERE abs(r.unit_price - p.percentile_price) < 0.01
), per_q AS (
  SELECT item_url, quantity, count(*) AS cnt, min(rn) AS first_rn FROM band GROUP BY item_url, quantity
), pick AS (
  SELECT item_url, quantity,
         row_number() OVER (PARTITION BY item_url ORDER BY cnt DESC, first_rn) AS k
  FROM per_q
)
SELECT p.item_url, CAST(coalesce((SELECT sum(cnt) FROM per_q q WHERE q.item_url = p.item_url), 0) AS BIGINT) AS band_deals,
       k.quantity AS typical_quantity
FROM pct p LEFT JOIN pick k ON k.item_url = p.item_url AND k.k = 1
