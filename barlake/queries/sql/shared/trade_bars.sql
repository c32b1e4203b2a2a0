-- One-minute bars from the distinct trades with a positive price and quantity.
SELECT ticker, exchange, date_trunc('minute', t.ts) AS ts,
       first(price ORDER BY t.ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t.ts, trade_id) AS close,
       sum(quantity) AS volume, sum(price * quantity) AS volume_notional, count(*) AS trades_done
FROM (SELECT DISTINCT * FROM trade_ticks WHERE price > 0 AND quantity > 0) t
GROUP BY ALL
