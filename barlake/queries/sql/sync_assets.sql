SELECT ticker, exchange,
       CASE WHEN wanted THEN true WHEN m.is_active THEN false ELSE m.is_active END AS is_active,
       CASE WHEN asset_id IS NULL THEN 24 ELSE fetch_frequency_hours END AS fetch_frequency_hours,
       CASE WHEN asset_id IS NULL THEN TIMESTAMP '2024-03-10' ELSE created_at END AS created_at,
       CASE WHEN asset_id IS NULL THEN 'added'
            WHEN wanted AND m.is_active IS NOT true THEN 'reactivated'
            WHEN wanted IS NULL AND m.is_active THEN 'deactivated'
            ELSE 'unchanged' END AS action
FROM monitored_assets m
FULL JOIN (SELECT DISTINCT ticker, exchange, true AS wanted FROM asset_config
           WHERE ticker IS NOT NULL AND exchange IS NOT NULL) USING (ticker, exchange)
