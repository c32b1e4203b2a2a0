-- How a refresh of the last 360 days ends for each active asset.
SELECT m.ticker, m.exchange, DATE '2023-03-16' AS start_date, DATE '2024-03-10' AS end_date,
       CASE WHEN count(a.ts) > 0 THEN 'completed' ELSE 'failed' END AS status,
       count(a.ts) AS records_fetched, count(DISTINCT date_trunc('month', a.ts))::INT AS months_saved,
       CASE WHEN count(a.ts) = 0 THEN 'No price data found in API response' END AS error_message
FROM monitored_assets m
LEFT JOIN accepted a ON a.ticker = m.ticker AND a.exchange = m.exchange
 AND a.ts::DATE BETWEEN DATE '2023-03-16' AND DATE '2024-03-10'
WHERE m.is_active
GROUP BY m.ticker, m.exchange
