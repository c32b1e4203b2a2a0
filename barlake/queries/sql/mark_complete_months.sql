WITH filled AS (
    SELECT ticker, exchange, year(ts) AS year, month(ts) AS month,
           count(DISTINCT date_trunc('minute', ts)) AS present
    FROM (SELECT ticker, exchange, ts FROM archive_bars
          UNION ALL SELECT ticker, exchange, ts FROM dense_bars)
    GROUP BY ALL
), counted AS (
    SELECT l.*, coalesce(present, 0) AS stored_minutes,
           last_day(make_date(l.year, l.month, 1)) AS last_day
    FROM collection_progress l LEFT JOIN filled USING (ticker, exchange, year, month)
), judged AS (
    SELECT *, day(last_day) * 1440 - stored_minutes AS missing_minutes,
           missing_minutes = 0 AND last_day < DATE '2024-03-10' AS complete
    FROM counted
)
SELECT ticker, exchange, year, month, stored_minutes, missing_minutes, complete AS is_month_complete,
       judged.is_month_complete IS DISTINCT FROM complete AS changed,
       records_count, uploaded, upload_attempts
FROM judged
