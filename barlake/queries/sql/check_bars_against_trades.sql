SELECT ticker, exchange, ts, t.trades_done AS trades, t.low AS trade_low, t.high AS trade_high,
       b.low AS bar_low, b.high AS bar_high,
       CASE WHEN b.row_id IS NULL THEN 'no_bar'
            WHEN b.low IS NULL OR b.high IS NULL THEN 'no_range'
            WHEN t.low < b.low OR t.high > b.high THEN 'outside'
            ELSE 'inside' END AS verdict
FROM trade_bars t LEFT JOIN stored_bars b USING (ticker, exchange, ts)
