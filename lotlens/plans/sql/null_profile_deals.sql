-- NULL count per deals column and the row count.
SELECT count(*) AS n_rows,
       CAST(sum(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_id,
       CAST(sum(CASE WHEN item_url IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_item_url,
       CAST(sum(CASE WHEN deal_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_deal_ts,
       CAST(sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_quantity,
       CAST(sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price,
       CAST(sum(CASE WHEN enchant_level IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_enchant_level,
       CAST(sum(CASE WHEN row_color IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_row_color,
       CAST(sum(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_name
FROM deals
