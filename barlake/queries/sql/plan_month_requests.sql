SELECT request_id, ticker, exchange, min(d)::DATE AS piece_start, max(d)::DATE AS piece_end
FROM (SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY)) AS d
      FROM covered_requests)
GROUP BY request_id, ticker, exchange, date_trunc('month', d)
