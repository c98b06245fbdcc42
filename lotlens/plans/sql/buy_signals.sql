-- Per item: trailing-day 90th-percentile unit price, buy threshold (x 0.9), typical lot, signal.
WITH recent AS (
  SELECT id, item_url, quantity, price / quantity AS unit_price
  FROM deals WHERE deal_ts >= TIMESTAMP '2026-11-30 00:00:00' AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY unit_price, id) AS rn,
         count(*) OVER (PARTITION BY item_url) AS n
  FROM recent
), pct AS (
  SELECT item_url, n AS n_deals, unit_price AS percentile_price FROM ranked
  WHERE rn = least(greatest(CAST(ceil(n * 0.9) AS BIGINT), 1), n)
), band AS (
  SELECT r.item_url, r.quantity, r.rn FROM ranked r JOIN pct p USING (item_url)
  WHERE abs(r.unit_price - p.percentile_price) < 0.01
), per_q AS (
  SELECT item_url, quantity, count(*) AS cnt, min(rn) AS first_rn FROM band GROUP BY item_url, quantity
), typ AS (
  SELECT item_url, quantity AS typical_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY item_url ORDER BY cnt DESC, first_rn) AS k FROM per_q
  ) WHERE k = 1
)
SELECT i.url, i.name, i.min_price, coalesce(p.n_deals, 0) AS n_deals, p.percentile_price,
       t.typical_quantity, p.percentile_price * 0.9 AS buy_below,
       CASE WHEN p.n_deals IS NULL THEN 'NO_DATA'
            WHEN i.min_price IS NULL THEN 'NO_QUOTE'
            WHEN i.min_price < p.percentile_price * 0.9 THEN 'BUY'
            ELSE 'WAIT' END AS signal
FROM market_items i LEFT JOIN pct p ON p.item_url = i.url LEFT JOIN typ t ON t.item_url = i.url
