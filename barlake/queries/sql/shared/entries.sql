-- Price entries with their time and measures. A JSON string keeps its quotes, so it is no number.
SELECT request_id, pos, ticker, exchange,
       CASE WHEN regexp_full_match(time_text,
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                 AND time_text NOT LIKE '0000%'
            THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(TRY_CAST(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
                 + coalesce(TRY_CAST(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
       END AS ts,
       TRY_CAST((entry -> 'open')::VARCHAR AS DOUBLE) AS open,
       TRY_CAST((entry -> 'high')::VARCHAR AS DOUBLE) AS high,
       TRY_CAST((entry -> 'low')::VARCHAR AS DOUBLE) AS low,
       TRY_CAST((entry -> 'close')::VARCHAR AS DOUBLE) AS close,
       TRY_CAST((entry -> 'volume')::VARCHAR AS DOUBLE) AS volume,
       TRY_CAST((entry -> 'volumeNotional')::VARCHAR AS DOUBLE) AS volume_notional,
       TRY_CAST((entry -> 'tradesDone')::VARCHAR AS BIGINT) AS trades_done
FROM (SELECT *, coalesce(nullif(entry ->> 'date', ''), nullif(entry ->> 'timestamp', '')) AS time_text
      FROM raw_entries)
