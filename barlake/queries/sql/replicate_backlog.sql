WITH tried AS (
    SELECT ticker, exchange, year, month, upload_attempts, file_rows,
           file_rows IS NOT NULL AND object_key IS NOT NULL AND success IS NOT false AS copied,
           CASE WHEN file_rows IS NULL THEN 'missing file'
                WHEN object_key IS NULL THEN 'missing key'
                WHEN NOT success THEN error_message END AS failure
    FROM backlog
    LEFT JOIN (SELECT * FROM attempts WHERE turn = 1) USING (ticker, exchange, year, month)
    LEFT JOIN file_contents ON file_path = local_path
    WHERE age_months >= 1
)
SELECT ticker, exchange, year, month, copied AS uploaded, upload_attempts + 1 AS upload_attempts,
       failure AS upload_error, TIMESTAMP '2024-03-10' AS last_upload_attempt,
       CASE WHEN copied THEN file_rows ELSE 0 END AS rows_copied
FROM tried
