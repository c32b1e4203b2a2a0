SELECT store, ticker, exchange, year, month, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM month_files
GROUP BY ALL
