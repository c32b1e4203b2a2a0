WITH covered AS (
    SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS d
    FROM covered_requests
)
SELECT ticker, min(d) AS window_start, max(d) AS window_end,
       count(DISTINCT request_id) AS requests, min(request_id) AS first_request_id
FROM (SELECT *, d - dense_rank() OVER (PARTITION BY ticker ORDER BY d)::INT AS stretch FROM covered)
GROUP BY ticker, stretch
