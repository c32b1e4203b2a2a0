SELECT ticker, pos IS NOT NULL AS found, pos, exchange, start_date
FROM (SELECT DISTINCT ticker FROM monitored_assets) LEFT JOIN asset_config USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos) = 1
