SELECT ticker, exchange, ts, batch_seq, pos,
       open, high, low, close, volume, volume_notional, trades_done, open_interest
FROM new_bars
