-- Distinct upload attempts, numbered within their month.
SELECT *, row_number() OVER (PARTITION BY ticker, exchange, year, month ORDER BY attempt_seq) AS turn
FROM (SELECT DISTINCT * FROM upload_log)
