SELECT request_id, window_start, window_end, unreadable_date FROM checked_requests
