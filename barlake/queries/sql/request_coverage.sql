SELECT request_id, greatest(final_day - first_day + 1, 0)::INT AS days_requested,
       count(DISTINCT ts::DATE)::INT AS days_with_bars, count(DISTINCT ts) AS bars,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM covered_requests r
LEFT JOIN archive_bars b
  ON b.ticker = r.ticker AND b.exchange = r.exchange AND b.ts::DATE BETWEEN first_day AND final_day
GROUP BY ALL
