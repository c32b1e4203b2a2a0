WITH answers AS (
    SELECT ticker, exchange, year, month,
           coalesce(min(turn) FILTER (success), count(*) + 1) AS first_accepted,
           max(error_message) FILTER (turn = 3) AS third_error
    FROM attempts GROUP BY ALL
), tried AS (
    SELECT *, file_rows IS NOT NULL AND coalesce(first_accepted, 1) <= 3 AS copied
    FROM keyed_ledger
    LEFT JOIN answers USING (ticker, exchange, year, month)
    LEFT JOIN file_contents ON file_path = 'data/' || own_key
    WHERE uploaded IS NOT true
)
SELECT ticker, exchange, year, month,
       CASE WHEN file_rows IS NULL THEN 1 ELSE least(coalesce(first_accepted, 1), 3) END::INT AS tries,
       copied AS uploaded, upload_attempts + tries AS upload_attempts,
       CASE WHEN file_rows IS NULL THEN 'Monthly file not found: data/' || own_key
            WHEN NOT copied THEN third_error END AS upload_error,
       CASE WHEN copied THEN file_rows ELSE 0 END AS rows_copied
FROM tried
