SELECT ticker, exchange, year, month, own_key AS object_key, file_rows IS NOT NULL AS success,
       CASE WHEN NOT success THEN 'Monthly file not found: data/' || own_key END AS error,
       coalesce(file_rows, 0) AS rows_copied, first_ts, last_ts
FROM keyed_ledger LEFT JOIN file_contents ON file_path = 'data/' || own_key
