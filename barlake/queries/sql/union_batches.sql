SELECT ticker, exchange, ts, is_new,
       open, high, low, close, volume, volume_notional, trades_done, note, open_interest
FROM (SELECT *, false AS is_new FROM stored_bars
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM new_bars)
