SELECT path AS local_path, ticker, exchange, year, month,
       (2024 - year) * 12 + 3 - month AS age_months,
       format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS object_key
FROM month_files
WHERE store = 'local' AND age_months >= 0
