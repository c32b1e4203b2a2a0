SELECT format('{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS object_key,
       row_number() OVER (PARTITION BY ticker, exchange, year, month ORDER BY ts) - 1 AS file_pos,
       ticker, exchange, ts AS "timestamp", open, high, low, close, volume,
       volume_notional AS "volumeNotional", trades_done AS "tradesDone", note
FROM stored_bars
