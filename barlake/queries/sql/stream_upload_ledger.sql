SELECT ticker, exchange, year, month, count(*) AS attempts,
       last(success ORDER BY turn) AS uploaded,
       last(CASE WHEN NOT success THEN error_message END ORDER BY turn) AS upload_error,
       last(attempted_at ORDER BY turn) AS last_upload_attempt,
       count(*) - coalesce(max(turn) FILTER (success), 0) AS open_failures,
       open_failures >= 3 AS alert
FROM attempts SEMI JOIN collection_progress USING (ticker, exchange, year, month)
GROUP BY ticker, exchange, year, month
