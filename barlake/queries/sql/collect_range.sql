WITH readable AS (
    SELECT request_id, count(*) AS n, count(DISTINCT date_trunc('month', ts))::INT AS n_months
    FROM entries WHERE ts IS NOT NULL GROUP BY request_id
)
SELECT request_id,
       CASE WHEN r.error IS NOT NULL OR r.exchange IS NULL THEN 'rejected'
            WHEN a.fetched_at IS NULL
                 OR a.error IN ('API request failed', 'API result contains error') THEN 'api_error'
            WHEN a.error = 'Invalid API response format' THEN 'invalid_format'
            WHEN a.error IS NOT NULL THEN 'no_price_data'
            WHEN n IS NULL THEN 'no_valid_records'
            ELSE 'stored' END AS outcome,
       CASE WHEN outcome = 'stored' THEN n ELSE 0 END AS total_records,
       CASE WHEN outcome = 'stored' THEN n_months ELSE 0 END AS months_saved
FROM checked_requests r
LEFT JOIN judged_responses a USING (request_id)
LEFT JOIN readable USING (request_id)
