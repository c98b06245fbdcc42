-- Stored colour values by frequency.
SELECT row_color, count(*) AS n_deals,
       row_number() OVER (ORDER BY count(*) DESC, row_color) AS position
FROM deals WHERE row_color IS NOT NULL GROUP BY row_color
