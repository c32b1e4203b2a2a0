SELECT ticker, exchange, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS failures, last(error_message ORDER BY run_id) AS last_error, recovered_run_id
FROM (SELECT *, min(run_id) FILTER (status = 'completed')
                    OVER (PARTITION BY ticker, exchange ORDER BY run_id DESC) AS recovered_run_id
      FROM collection_runs)
WHERE status = 'failed'
GROUP BY ALL
