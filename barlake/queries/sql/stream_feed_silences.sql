WITH spells AS (
    SELECT ticker, exchange, received_at AS silent_from,
           lead(received_at, 1, TIMESTAMP '2024-03-10')
               OVER (PARTITION BY ticker, exchange ORDER BY received_at) AS silent_until
    FROM (SELECT DISTINCT ticker, exchange, received_at
          FROM incoming_bars WHERE received_at < TIMESTAMP '2024-03-10')
)
SELECT spells.*, floor(epoch(silent_until - silent_from) / 60)::BIGINT AS silent_minutes,
       silent_until = TIMESTAMP '2024-03-10' AS ongoing
FROM spells JOIN monitored_assets USING (ticker, exchange)
WHERE is_active AND silent_until > silent_from + to_hours(coalesce(fetch_frequency_hours, 24))
