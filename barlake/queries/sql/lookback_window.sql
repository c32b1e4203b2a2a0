SELECT ticker, exchange, DATE '2024-03-10' - 360 AS window_start, DATE '2024-03-10' AS window_end
FROM monitored_assets
WHERE is_active
