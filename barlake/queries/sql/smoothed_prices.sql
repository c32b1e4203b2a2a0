WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, exchange, ts, close, row_number() OVER (PARTITION BY ticker, exchange ORDER BY ts) AS n
    FROM priced_bars
), smoothed AS (
    SELECT *, close AS ema_fast, close AS ema_slow FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.*, 2 / 13 * b.close + 11 / 13 * s.ema_fast, 2 / 27 * b.close + 25 / 27 * s.ema_slow
    FROM smoothed s JOIN numbered b ON b.ticker = s.ticker AND b.exchange = s.exchange AND b.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
