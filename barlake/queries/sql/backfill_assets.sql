SELECT c.ticker, c.exchange, DATE '2012-01-01' AS start_date, DATE '2024-03-10' AS end_date,
       CASE WHEN count(ts) > 0 THEN 'completed' ELSE 'failed' END AS status,
       count(ts) AS records_fetched, count(DISTINCT ts) AS stored_records,
       count(DISTINCT date_trunc('month', ts))::INT AS months_saved,
       max(m.asset_id) IS NULL AS newly_registered,
       CASE WHEN count(ts) = 0 THEN 'No price data found in API response' END AS error_message
FROM (SELECT DISTINCT ticker, exchange FROM asset_config WHERE ticker <> '' AND exchange <> '') c
LEFT JOIN monitored_assets m USING (ticker, exchange)
LEFT JOIN accepted a ON a.ticker = c.ticker AND a.exchange = c.exchange AND ts >= DATE '2012-01-01'
GROUP BY c.ticker, c.exchange
