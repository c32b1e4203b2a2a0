SELECT ticker, exchange, previous + INTERVAL 1 MINUTE AS gap_start, m - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', previous, m) - 1 AS missing_minutes
FROM (SELECT *, lag(m) OVER (PARTITION BY ticker, exchange ORDER BY m) AS previous
      FROM (SELECT DISTINCT ticker, exchange, date_trunc('minute', ts) AS m FROM stored_bars))
WHERE missing_minutes > 0
