WITH tried AS (
    SELECT progress_id, count(*) AS n, max(attempted_at) AS tried_at,
           last(success ORDER BY attempt_seq) AS succeeded,
           last(CASE WHEN NOT success THEN error_message END ORDER BY attempt_seq) AS last_error
    FROM collection_progress JOIN attempts USING (ticker, exchange, year, month)
    WHERE updated_at IS NULL OR attempted_at > updated_at
    GROUP BY progress_id
)
SELECT ticker, exchange, year, month, coalesce(n, 0) AS applied,
       coalesce(succeeded, uploaded) AS uploaded,
       (upload_attempts + coalesce(n, 0))::INT AS upload_attempts,
       CASE WHEN n IS NULL THEN upload_error ELSE last_error END AS upload_error,
       coalesce(tried_at, last_upload_attempt) AS last_upload_attempt,
       coalesce(tried_at, updated_at) AS updated_at
FROM collection_progress LEFT JOIN tried USING (progress_id)
