-- The last delivered record of each asset and time.
SELECT *
FROM accepted
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, ts ORDER BY batch_seq DESC, pos DESC) = 1
