SELECT ticker, exchange, ts, open, high, low, close, volume, volume_notional, trades_done, note
FROM stored_bars
WHERE ticker = 'zorvaquvo' AND exchange = 'Kelvorat' AND year = 2024 AND month = 1
