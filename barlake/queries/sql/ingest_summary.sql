SELECT batch_seq, ticker, exchange,
       coalesce(sum(n) FILTER (label IS NOT NULL), 0)::BIGINT AS total_records,
       coalesce(sum(n) FILTER (label IS NULL), 0)::BIGINT AS rejected_records,
       count(label)::INT AS months_saved,
       string_agg(label || ':' || n, ',' ORDER BY label) AS month_records
FROM (SELECT batch_seq, ticker, exchange, strftime(ts, '%Y-%m') AS label, count(DISTINCT pos) AS n
      FROM records GROUP BY ALL)
GROUP BY ALL
