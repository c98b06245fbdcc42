-- Snapshots kept by 7-day retention as of 2026-12-01 00:00 (NULL times kept).
SELECT * FROM price_snapshots WHERE ts IS NULL OR ts >= TIMESTAMP '2026-11-24 00:00:00'
