WITH schedule AS (
    SELECT ticker, exchange,
           CASE WHEN done_at IS NULL THEN 'backfill'
                WHEN done_at + to_hours(coalesce(fetch_frequency_hours, 24)) <= TIMESTAMP '2024-03-10'
                     THEN 'refresh'
                ELSE 'skip' END AS mode
    FROM (SELECT DISTINCT ticker, exchange FROM asset_config WHERE ticker <> '' AND exchange <> '')
    LEFT JOIN monitored_assets USING (ticker, exchange)
    LEFT JOIN (SELECT ticker, exchange, max(completed_at) AS done_at
               FROM collection_runs WHERE status = 'completed' GROUP BY ALL) USING (ticker, exchange)
), times AS (
    SELECT ticker, exchange, ts, true AS fetched
    FROM accepted JOIN schedule USING (ticker, exchange)
    WHERE mode = 'backfill' AND ts >= DATE '2012-01-01'
       OR mode = 'refresh' AND ts::DATE BETWEEN DATE '2023-03-16' AND DATE '2024-03-10'
    UNION ALL
    SELECT ticker, exchange, ts, NULL FROM stored_bars
)
SELECT ticker, exchange, mode,
       CASE WHEN count(fetched) > 0 THEN 'completed' WHEN mode <> 'skip' THEN 'failed' END AS status,
       count(fetched) AS records_fetched, count(DISTINCT ts) AS stored_records
FROM schedule LEFT JOIN times USING (ticker, exchange)
GROUP BY ticker, exchange, mode
