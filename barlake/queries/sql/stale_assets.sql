SELECT ticker, exchange, coalesce(m.fetch_frequency_hours, 24) AS fetch_frequency_hours,
       last_completed_at,
       floor(epoch(TIMESTAMP '2024-03-10' - last_completed_at) / 3600)::BIGINT AS age_hours
FROM monitored_assets m
LEFT JOIN (SELECT ticker, exchange, max(completed_at) AS last_completed_at
           FROM collection_runs WHERE status = 'completed' GROUP BY ALL) USING (ticker, exchange)
WHERE is_active AND (age_hours IS NULL OR age_hours >= coalesce(m.fetch_frequency_hours, 24))
