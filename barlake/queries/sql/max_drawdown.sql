WITH troughs AS (
    SELECT *
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker, exchange ORDER BY ts) AS peak FROM priced_bars)
    QUALIFY row_number() OVER (PARTITION BY ticker, exchange ORDER BY close / peak, ts) = 1
)
SELECT ticker, exchange, min(b.ts) FILTER (b.close = t.peak) AS peak_ts, t.peak AS peak_close,
       t.ts AS trough_ts, t.close AS trough_close, t.close / t.peak AS trough_ratio,
       min(b.ts) FILTER (b.ts > t.ts AND b.close >= t.peak) AS recovered_ts
FROM troughs t JOIN priced_bars b USING (ticker, exchange)
GROUP BY ALL
