-- Valid requests, cut to the days from the start of history to today.
SELECT request_id, ticker, exchange,
       greatest(window_start, DATE '2012-01-01') AS first_day,
       least(window_end, DATE '2024-03-10') AS final_day
FROM checked_requests
WHERE error IS NULL
