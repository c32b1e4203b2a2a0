-- Ledger rows with the key that their asset-month should have, and their age.
SELECT *,
       format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS own_key,
       (2024 - year) * 12 + 3 - month AS age_months
FROM collection_progress
