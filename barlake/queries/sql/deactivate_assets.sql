SELECT ticker, exchange, CASE WHEN named THEN false ELSE is_active END AS is_active,
       CASE WHEN named THEN TIMESTAMP '2024-03-10' END AS updated_at, named IS true AS matched
FROM monitored_assets
LEFT JOIN (SELECT DISTINCT ticker, exchange, true AS named
           FROM asset_commands WHERE command = 'deactivate') USING (ticker, exchange)
