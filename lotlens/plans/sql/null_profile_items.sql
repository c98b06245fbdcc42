-- NULL counts of url, ask and name in the item dimension.
SELECT count(*) AS n_rows,
       CAST(sum(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_url,
       CAST(sum(CASE WHEN min_price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_min_price,
       CAST(sum(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_name
FROM market_items
