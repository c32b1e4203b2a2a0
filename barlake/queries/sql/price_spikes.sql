SELECT *, CASE WHEN close > median_close THEN 'up' ELSE 'down' END AS direction
FROM (SELECT ticker, exchange, ts, close,
             median(close) OVER near AS median_close, (count(*) OVER near)::INT AS neighbours
      FROM priced_bars
      WINDOW near AS (PARTITION BY ticker, exchange ORDER BY ts
                      ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING))
WHERE close > 2 * median_close OR close < median_close / 2
