WITH touched AS (
    SELECT ticker, exchange, year, month, count(*) AS records_count
    FROM accepted
    GROUP BY ticker, exchange, year, month, batch_seq
    QUALIFY batch_seq = max(batch_seq) OVER (PARTITION BY ticker, exchange, year, month)
)
SELECT ticker, exchange, year, month, 'kept' AS action, records_count, last_date_collected,
       object_key, uploaded, upload_attempts, last_upload_attempt, upload_error, created_at
FROM collection_progress ANTI JOIN touched USING (ticker, exchange, year, month)
UNION ALL
SELECT ticker, exchange, year, month,
       CASE WHEN progress_id IS NULL THEN 'inserted' ELSE 'replaced' END,
       touched.records_count, DATE '2024-03-10',
       format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month),
       false, 0, NULL, NULL, TIMESTAMP '2024-03-10'
FROM touched LEFT JOIN collection_progress USING (ticker, exchange, year, month)
