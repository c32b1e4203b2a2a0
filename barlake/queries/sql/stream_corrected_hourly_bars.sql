SELECT ticker, exchange, date_trunc('hour', b.ts) AS ts,
       arg_min(open, b.ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, b.ts) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM new_bars b
GROUP BY ALL
