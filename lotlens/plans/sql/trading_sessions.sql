-- Runs of an item's valid deals with no gap above 30 minutes.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), g AS (
  SELECT item_url, deal_ts, quantity,
         CASE WHEN lag(deal_ts) OVER w IS NULL OR deal_ts > lag(deal_ts) OVER w + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_session
  FROM v WINDOW w AS (PARTITION BY item_url ORDER BY deal_ts)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY item_url ORDER BY deal_ts, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT item_url, min(deal_ts) AS session_start, max(deal_ts) AS session_end, count(*) AS n_deals,
       CAST(sum(quantity) AS BIGINT) AS units
FROM s GROUP BY item_url, sid
