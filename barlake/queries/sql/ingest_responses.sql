SELECT ticker, exchange, ts, open, high, low, close, volume, volume_notional, trades_done
FROM (SELECT * FROM fetched_bars
      UNION ALL BY NAME
      SELECT * FROM stored_bars ANTI JOIN fetched_bars USING (ticker, exchange, ts))
SEMI JOIN fetched_bars USING (ticker, exchange, year, month)
