SELECT ticker, exchange, year, month, records_count, count(*) AS stored_records,
       max(ts) AS last_bar_at, last(close ORDER BY ts) AS last_close, sum(volume) AS volume_sum,
       format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS object_key,
       DATE '2024-03-10' AS last_date_collected, true AS uploaded, 1 AS upload_attempts
FROM merged_bars
JOIN (SELECT ticker, exchange, year, month, count(*) AS records_count FROM accepted GROUP BY ALL)
     USING (ticker, exchange, year, month)
GROUP BY ticker, exchange, year, month, records_count
