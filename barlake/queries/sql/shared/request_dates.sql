-- Every date that a request states, and the day it names if it is real.
SELECT request_id, field, date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND date_text NOT LIKE '0000%'
            THEN TRY_CAST(date_text AS DATE) END AS real_date
FROM (UNPIVOT fetch_requests ON start_date, end_date, specific_date INTO NAME field VALUE date_text)
WHERE date_text <> ''
