SELECT DISTINCT batch_seq, pos,
       CASE WHEN date_text <> '' THEN 'date' WHEN timestamp_text <> '' THEN 'timestamp' END AS time_field,
       ts, year(ts)::INT AS year, month(ts)::INT AS month,
       CASE WHEN time_text IS NULL THEN 'missing' WHEN ts IS NULL THEN 'unreadable' END AS error
FROM records
