-- Items never refreshed or refreshed at least 60 minutes before 2026-12-01 00:00.
SELECT url, name, last_updated FROM market_items
WHERE last_updated IS NULL OR last_updated <= TIMESTAMP '2026-11-30 23:00:00'
