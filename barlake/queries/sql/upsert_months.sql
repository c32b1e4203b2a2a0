SELECT ticker, exchange, year, month, ts,
       open, high, low, close, volume, volume_notional, trades_done, note, open_interest
FROM merged_bars
