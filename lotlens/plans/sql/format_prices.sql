-- Asks as site-style rouble text: round half up to 2 decimals, space-grouped thousands.
SELECT url, min_price,
       replace(format('{:,.2f}', floor(min_price * 100 + 0.5) / 100), ',', ' ') || ' ₽' AS min_price_text
FROM market_items WHERE min_price IS NOT NULL
