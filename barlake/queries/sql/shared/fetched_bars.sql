-- The last fetched entry of each asset and time.
SELECT *, year(ts)::INT AS year, month(ts)::INT AS month
FROM entries
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, ts ORDER BY request_id DESC, pos DESC) = 1
