SELECT o.ticker, o.exchange, o.year, o.month, 'data/' || o.object_key AS local_path,
       CASE WHEN count(l.ticker) > 0 THEN 'replaced' ELSE 'inserted' END AS action,
       count(*) AS records_count, min(ts) AS first_ts, max(ts) AS last_ts, sum(volume) AS volume_sum,
       DATE '2024-03-10' AS last_date_collected,
       true AS uploaded, 0 AS upload_attempts, NULL::VARCHAR AS upload_error
FROM replica_objects o
LEFT JOIN collection_progress l
  ON l.ticker = o.ticker AND l.exchange = o.exchange AND l.year = o.year AND l.month = o.month
WHERE 'data/' || o.object_key NOT IN (SELECT file_path FROM archive_bars)
GROUP BY o.ticker, o.exchange, o.year, o.month, o.object_key
