SELECT request_id, window_start AS start_sent, window_end AS end_sent, status_code,
       coalesce(status_code >= 400, true) AS failed,
       CASE WHEN NOT failed THEN strlen(body) END AS body_bytes,
       CASE WHEN failed
            THEN 'API request failed: ' || coalesce('HTTP ' || status_code, 'no answer') END AS error
FROM checked_requests r
LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id)
WHERE r.error IS NULL
