WITH homes AS (
    SELECT row_id,
           format('data/{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet', ticker, exchange, year, month) AS home
    FROM stored_bars
), placed AS (
    SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY row_id) AS previous_ts
    FROM archive_bars LEFT JOIN homes USING (row_id)
), counts AS (
    SELECT file_path, count(row_id) AS rows_before,
           count(row_id) FILTER (ts IS NULL) AS null_times,
           count(ts) FILTER (home IS NULL) AS superseded,
           count(*) FILTER (home <> file_path) AS misfiled,
           count(*) FILTER (ts < previous_ts) AS out_of_order,
           count(*) FILTER (row_id IS NULL) AS rows_after
    FROM (SELECT * FROM placed UNION ALL BY NAME SELECT home AS file_path FROM homes)
    GROUP BY file_path
)
SELECT *, null_times + superseded + misfiled + out_of_order > 0 OR rows_after <> rows_before AS rewritten
FROM counts
