-- What each month file holds.
SELECT file_path, count(*) AS file_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM archive_bars
GROUP BY file_path
