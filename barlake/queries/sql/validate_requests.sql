SELECT request_id, error,
       CASE WHEN error IS NULL THEN window_start END AS window_start,
       CASE WHEN error IS NULL THEN window_end END AS window_end
FROM checked_requests
