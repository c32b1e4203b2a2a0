-- The archive after the delivered records are merged in.
SELECT *, true AS is_new FROM new_bars
UNION ALL BY NAME
SELECT *, false AS is_new FROM stored_bars ANTI JOIN new_bars USING (ticker, exchange, ts)
