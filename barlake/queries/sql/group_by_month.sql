SELECT ticker, exchange, year(ts)::INT AS year, month(ts)::INT AS month,
       count(DISTINCT (batch_seq, pos)) AS records_count, count(*) AS raw_rows
FROM records
WHERE ts IS NOT NULL
GROUP BY ALL
