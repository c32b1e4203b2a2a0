-- Delivered records, copies included, with the text that gives their time and that time in UTC.
SELECT *,
       CASE WHEN regexp_full_match(time_text,
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                 AND time_text NOT LIKE '0000%'
            THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(TRY_CAST(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
                 + coalesce(TRY_CAST(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
       END AS ts
FROM (SELECT *, coalesce(nullif(date_text, ''), nullif(timestamp_text, '')) AS time_text
      FROM incoming_bars)
