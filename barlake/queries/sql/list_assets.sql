SELECT row_number() OVER (ORDER BY ticker, exchange) AS list_index, ticker, exchange,
       is_active IS true AS is_active, created_at
FROM monitored_assets
