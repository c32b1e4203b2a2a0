SELECT ticker, exchange, count(progress_id) AS months,
       count(progress_id) FILTER (uploaded IS NOT true) AS months_not_uploaded,
       coalesce(sum(file_size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT * FROM monitored_assets ANTI JOIN asset_config USING (ticker, exchange) WHERE is_active)
LEFT JOIN collection_progress USING (ticker, exchange)
GROUP BY ALL
