WITH known AS (
    SELECT ticker, exchange, year, month, n, last_bar_at, progress_id, uploaded AS was_uploaded,
           format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS own_key
    FROM (SELECT ticker, exchange, year, month, count(*) AS n, max(ts) AS last_bar_at
          FROM stored_bars GROUP BY ALL)
    FULL JOIN collection_progress USING (ticker, exchange, year, month)
)
SELECT ticker, exchange, year, month,
       CASE WHEN n IS NULL THEN 'dropped' WHEN progress_id IS NULL THEN 'added' ELSE 'rebuilt' END AS action,
       coalesce(n, 0) AS stored_records, last_bar_at, own_key AS object_key,
       l.size_bytes AS file_size_bytes,
       (r.size_bytes = l.size_bytes AND r.modified_at >= l.modified_at) IS true AS uploaded,
       was_uploaded
FROM known
LEFT JOIN file_listing l ON l.store = 'local' AND l.path = 'data/' || own_key
LEFT JOIN file_listing r ON r.store = 'replica' AND r.path = own_key
