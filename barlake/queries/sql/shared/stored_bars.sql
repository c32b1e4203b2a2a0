-- The last written row of each asset and time.
SELECT *, year(ts)::INT AS year, month(ts)::INT AS month
FROM archive_bars
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, ts ORDER BY row_id DESC) = 1
