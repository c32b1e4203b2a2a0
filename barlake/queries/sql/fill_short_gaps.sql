WITH present AS (
    SELECT ticker, exchange, date_trunc('minute', ts) AS m,
           last(close ORDER BY ts) AS close, last(volume ORDER BY ts) AS volume
    FROM priced_bars GROUP BY ALL
), spaced AS (
    SELECT *, date_diff('minute', m, lead(m) OVER (PARTITION BY ticker, exchange ORDER BY m)) - 1 AS hole
    FROM present
)
SELECT ticker, exchange, m + to_minutes(step) AS ts, close,
       CASE WHEN step > 0 THEN 0 ELSE volume END AS volume, step > 0 AS filled
FROM (SELECT *, unnest(generate_series(0, CASE WHEN hole <= 15 THEN hole ELSE 0 END)) AS step FROM spaced)
