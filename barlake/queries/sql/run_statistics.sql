WITH levels AS (
    SELECT 'month' AS level, exchange AS place, strftime(end_date, '%Y-%m') AS run_month, *
    FROM collection_runs
    UNION ALL SELECT 'exchange', exchange, 'all', * FROM collection_runs
    UNION ALL SELECT 'all', 'all', 'all', * FROM collection_runs
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY level, place, run_month, status, error_message) AS seen
    FROM levels
)
SELECT level, place AS exchange, run_month, count(*) AS runs,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'failed') AS failed,
       runs - completed - failed AS unfinished,
       coalesce(sum(records_fetched) FILTER (status = 'completed'), 0)::BIGINT AS records_fetched,
       count(DISTINCT (ticker, counted.exchange)) AS assets,
       first(error_message ORDER BY seen DESC, error_message)
           FILTER (status = 'failed' AND error_message IS NOT NULL) AS top_error
FROM counted
GROUP BY level, place, run_month
