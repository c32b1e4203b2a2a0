SELECT * FROM refresh_runs
