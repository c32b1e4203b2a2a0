SELECT ticker, exchange, is_active, fetch_frequency_hours, created_at, false AS inserted
FROM monitored_assets
UNION ALL
SELECT DISTINCT ticker, exchange, true, 24, TIMESTAMP '2024-03-10', true
FROM fetch_requests ANTI JOIN monitored_assets USING (ticker, exchange)
WHERE ticker IS NOT NULL AND exchange IS NOT NULL
