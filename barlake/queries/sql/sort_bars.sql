SELECT ticker, exchange, year, month, ts,
       row_number() OVER (PARTITION BY ticker, exchange, year, month ORDER BY ts) - 1 AS file_pos
FROM stored_bars
