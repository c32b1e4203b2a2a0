WITH by_run AS (
    SELECT *, CASE WHEN received_at < TIMESTAMP '2024-02-15' THEN 1 ELSE 2 END AS run FROM accepted
), marked AS (
    SELECT *, max(run) OVER (PARTITION BY ticker, exchange, year, month) AS last_run FROM by_run
)
SELECT ticker, exchange, year, month, last_run,
       count(*) FILTER (run = last_run) AS records_count, count(DISTINCT ts) AS stored_records,
       last(close ORDER BY ts, run, batch_seq, pos) AS last_close,
       count(DISTINCT ts) AS replica_records, true AS uploaded, 1 AS upload_attempts
FROM marked
GROUP BY ticker, exchange, year, month, last_run
