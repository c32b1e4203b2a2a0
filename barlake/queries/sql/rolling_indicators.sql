SELECT b.ticker, b.exchange, b.ts, count(*)::INT AS bars,
       avg(w.close) AS mean_close, min(w.close) AS min_close, max(w.close) AS max_close,
       sum(w.close * w.volume) FILTER (w.volume > 0) / sum(w.volume) FILTER (w.volume > 0) AS weighted_close
FROM priced_bars b
JOIN priced_bars w ON w.ticker = b.ticker AND w.exchange = b.exchange
 AND w.ts > b.ts - INTERVAL 60 MINUTE AND w.ts <= b.ts
GROUP BY ALL
