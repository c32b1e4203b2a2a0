WITH sides AS (
    SELECT substr(file_path, 6) AS object_key, true AS is_local, * FROM archive_bars
    UNION ALL BY NAME
    SELECT false AS is_local, * FROM replica_objects
), bars AS (
    SELECT * FROM sides WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_key, is_local, ts ORDER BY row_id DESC) = 1
), versions AS (
    SELECT object_key, ts, bool_or(is_local) AS here, bool_or(NOT is_local) AS there
    FROM bars
    GROUP BY object_key, ts, open, high, low, close, volume, volume_notional, trades_done, note
), times AS (
    SELECT object_key, ts, bool_or(here) AS here, bool_or(there) AS there
    FROM versions WHERE NOT (here AND there) GROUP BY object_key, ts
), sizes AS (
    SELECT object_key, count(*) FILTER (is_local) AS local_rows,
           count(*) FILTER (NOT is_local) AS replica_rows
    FROM sides GROUP BY object_key
)
SELECT object_key, local_rows, replica_rows,
       count(ts) FILTER (NOT there) AS only_local, count(ts) FILTER (NOT here) AS only_replica,
       count(ts) FILTER (here AND there) AS differing,
       min(ts) AS first_difference, count(ts) = 0 AS same_bars
FROM sizes LEFT JOIN times USING (object_key)
GROUP BY object_key, local_rows, replica_rows
