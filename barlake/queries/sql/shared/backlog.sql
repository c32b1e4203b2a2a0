-- Ledger rows of active assets that wait for an upload.
SELECT p.*
FROM keyed_ledger p JOIN monitored_assets m USING (ticker, exchange)
WHERE m.is_active AND p.uploaded IS NOT true AND p.upload_attempts < 3 AND p.local_path IS NOT NULL
