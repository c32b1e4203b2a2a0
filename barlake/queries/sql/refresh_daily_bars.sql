SELECT ticker, exchange, ts::DATE AS bar_date,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*) AS bars, bool_or(is_new) AS recomputed
FROM merged_bars
GROUP BY ALL
