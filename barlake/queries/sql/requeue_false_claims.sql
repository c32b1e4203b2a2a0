WITH checked AS (
    SELECT l.*,
           CASE WHEN uploaded IS NOT TRUE THEN NULL
                WHEN f.path IS NULL AND c.path IS NULL THEN 'ledger_only'
                WHEN c.path IS NULL THEN 'local_only'
                WHEN f.size_bytes <> c.size_bytes THEN 'size_differs'
                WHEN c.modified_at < f.modified_at THEN 'replica_older'
           END AS reason
    FROM (SELECT *, coalesce(object_key, own_key) AS its_key FROM keyed_ledger) l
    LEFT JOIN file_listing f ON f.store = 'local' AND f.path = 'data/' || its_key
    LEFT JOIN file_listing c ON c.store = 'replica' AND c.path = its_key
), afterwards AS (
    SELECT ticker, exchange, year, month, reason, uploaded, upload_attempts, last_upload_attempt,
           upload_error, updated_at, object_key, local_path
    FROM checked WHERE reason IS NULL
    UNION ALL
    SELECT ticker, exchange, year, month, reason, false, 0, NULL,
           NULL, TIMESTAMP '2024-03-10', its_key, 'data/' || its_key
    FROM checked WHERE reason IS NOT NULL
)
SELECT a.*,
       (uploaded IS NOT TRUE AND upload_attempts < 3 AND local_path IS NOT NULL AND is_active) IS TRUE
           AS in_backlog
FROM afterwards a LEFT JOIN monitored_assets USING (ticker, exchange)
