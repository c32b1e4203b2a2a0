WITH covered AS (
    SELECT ticker, exchange, run_id,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d
    FROM collection_runs WHERE status = 'completed'
)
SELECT ticker, exchange, min(d) AS covered_from, max(d) AS covered_to, count(DISTINCT run_id) AS runs,
       (min(d) - lag(max(d)) OVER (PARTITION BY ticker, exchange ORDER BY min(d)) - 1)::INT
           AS days_missing_before
FROM (SELECT *, d - dense_rank() OVER (PARTITION BY ticker, exchange ORDER BY d)::INT AS stretch
      FROM covered)
GROUP BY ticker, exchange, stretch
