SELECT ticker, exchange, year, month,
       CASE WHEN asset_id IS NULL THEN 'unregistered'
            WHEN is_active IS NOT true THEN 'inactive'
            WHEN local_path IS NULL THEN 'no_path'
            ELSE 'out_of_tries' END AS reason,
       upload_attempts, upload_error, file_size_bytes
FROM collection_progress LEFT JOIN monitored_assets USING (ticker, exchange)
WHERE uploaded IS NOT true AND progress_id NOT IN (SELECT progress_id FROM backlog)
