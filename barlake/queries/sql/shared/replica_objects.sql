-- The rows of the replica with the key of their object.
SELECT *,
       format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS object_key
FROM replica_bars
