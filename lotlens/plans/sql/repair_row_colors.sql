-- Colours starting with 'color:' (any ASCII case, untrimmed): trim, drop 'color: ' and ';'.
SELECT id,
       CASE WHEN lower(substr(row_color, 1, 6)) = 'color:'
            THEN replace(replace(trim(row_color, ' '), 'color: ', ''), ';', '')
            ELSE row_color END AS row_color
FROM deals
