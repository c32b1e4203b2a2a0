SELECT * EXCLUDE (run_id) FROM collection_runs
UNION ALL BY NAME
SELECT * EXCLUDE (months_saved), TIMESTAMP '2024-03-10' AS started_at,
       TIMESTAMP '2024-03-10' AS completed_at, TIMESTAMP '2024-03-10' AS created_at
FROM refresh_runs
