WITH on_disk AS (
    SELECT regexp_replace(path, '^data/', '') AS object_key, size_bytes AS local_bytes, modified_at AS local_at
    FROM file_listing WHERE store = 'local' AND ends_with(path, '.parquet')
), in_replica AS (
    SELECT path AS object_key, size_bytes AS replica_bytes, modified_at AS replica_at
    FROM file_listing WHERE store = 'replica' AND ends_with(path, '.parquet')
), claims AS (
    SELECT object_key, bool_or(uploaded) AS claimed
    FROM collection_progress WHERE object_key IS NOT NULL GROUP BY object_key
)
SELECT object_key,
       CASE WHEN local_bytes IS NULL AND replica_bytes IS NULL THEN 'ledger_only'
            WHEN replica_bytes IS NULL THEN 'local_only'
            WHEN local_bytes IS NULL THEN 'replica_only'
            WHEN local_bytes <> replica_bytes THEN 'size_differs'
            WHEN replica_at < local_at THEN 'replica_older'
            ELSE 'in_sync' END AS state,
       local_bytes, replica_bytes, claimed IS true AS ledger_uploaded,
       ledger_uploaded AND state NOT IN ('in_sync', 'replica_only') AS false_claim
FROM on_disk FULL JOIN in_replica USING (object_key) FULL JOIN claims USING (object_key)
