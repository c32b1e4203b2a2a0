SELECT ticker, exchange, year, month, local_path, object_key, upload_attempts, upload_error, age_months
FROM backlog
