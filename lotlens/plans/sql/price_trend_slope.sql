-- Least-squares slope of unit price on days since 2026-11-01, per item.
WITH v AS (
  SELECT *, price / quantity AS unit_price FROM deals
  WHERE quantity > 0 AND price > 0
    AND deal_ts NOT IN (TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:00')
), x AS (
  SELECT item_url, unit_price AS y,
         (epoch_us(deal_ts) - epoch_us(TIMESTAMP '2026-11-01 00:00:00')) / 86400000000.0 AS x
  FROM v
)
SELECT item_url, count(*) AS n_deals,
       CASE WHEN min(x) < max(x) THEN covar_samp(x, y) / var_samp(x) END AS slope,
       100 * (CASE WHEN min(x) < max(x) THEN covar_samp(x, y) / var_samp(x) END) / avg(y) AS slope_pct
FROM x GROUP BY item_url
