SELECT request_id, pos, r.ticker, r.exchange, ts, close
FROM entries JOIN fetch_requests r USING (request_id)
