-- Requests with their bounds and their first error.
SELECT r.*, s.real_date AS window_start, e.real_date AS window_end,
       coalesce(CASE WHEN s.real_date IS NULL THEN s.date_text END,
                CASE WHEN e.real_date IS NULL THEN e.date_text END) AS unreadable_date,
       CASE WHEN coalesce(r.ticker, '') = '' THEN 'Ticker symbol is required'
            WHEN s.date_text IS NOT NULL AND s.real_date IS NULL
                 THEN 'Invalid date format: ' || s.date_text || '. Use YYYY-MM-DD format'
            WHEN e.date_text IS NOT NULL AND e.real_date IS NULL
                 THEN 'Invalid date format: ' || e.date_text || '. Use YYYY-MM-DD format'
            WHEN s.real_date > e.real_date THEN 'Start date must be before or equal to end date'
       END AS error
FROM fetch_requests r
LEFT JOIN request_dates s ON s.request_id = r.request_id
 AND s.field = CASE WHEN r.specific_date <> '' THEN 'specific_date' ELSE 'start_date' END
LEFT JOIN request_dates e ON e.request_id = r.request_id
 AND e.field = CASE WHEN r.specific_date <> '' THEN 'specific_date' ELSE 'end_date' END
