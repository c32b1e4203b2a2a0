SELECT ticker, ts, count(*)::INT AS exchanges, sum(volume) AS volume,
       sum(close * volume) / sum(volume) AS price, min(close) AS low_close, max(close) AS high_close,
       first(exchange ORDER BY close, exchange) AS low_exchange,
       first(exchange ORDER BY close DESC, exchange) AS high_exchange
FROM priced_bars
WHERE volume > 0 AND ts = date_trunc('minute', ts)
GROUP BY ALL
