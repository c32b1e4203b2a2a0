SELECT * FROM trade_bars
