SELECT ticker, exchange, open, high, low, close, volume, volume_notional, trades_done, open_interest,
       count(DISTINCT (batch_seq, pos)) AS copies
FROM records
WHERE time_text IS NULL
GROUP BY ALL
