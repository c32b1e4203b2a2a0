SELECT ticker, exchange, ts, open, high, low, close, volume, volume_notional, trades_done, request_id
FROM fetched_bars
