SELECT r.request_id,
       CASE WHEN fetched_at IS NULL THEN 'unanswered' WHEN status_code < 400 THEN 'ok' ELSE 'failed' END
           AS outcome,
       status_code, floor(epoch(fetched_at - requested_at))::BIGINT AS wait_seconds
FROM fetch_requests r
LEFT JOIN (SELECT DISTINCT request_id, fetched_at, status_code FROM api_responses) a
  ON a.request_id = r.request_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 5 MINUTE
