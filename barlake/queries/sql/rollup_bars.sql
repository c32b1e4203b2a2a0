SELECT ticker, exchange, width_minutes, time_bucket(to_minutes(width_minutes), b.ts) AS ts,
       arg_min(open, b.ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, b.ts) AS close,
       sum(volume) AS volume, sum(volume_notional) AS volume_notional,
       sum(trades_done)::BIGINT AS trades_done, count(*) AS bars
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM stored_bars) b
GROUP BY ALL
