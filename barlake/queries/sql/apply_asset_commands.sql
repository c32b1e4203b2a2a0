WITH commands AS (
    SELECT c.*, m.is_active AS was_active,
           m.asset_id IS NOT NULL OR command_seq > min(command_seq) FILTER (command = 'register')
                                                   OVER (PARTITION BY ticker, exchange) AS present
    FROM (SELECT DISTINCT * FROM asset_commands) c LEFT JOIN monitored_assets m USING (ticker, exchange)
), judged AS (
    SELECT *,
           CASE WHEN ticker IS NULL OR exchange IS NULL OR command IS NULL
                     OR command NOT IN ('register', 'deactivate', 'reactivate') THEN 'rejected'
                WHEN command = 'register' THEN CASE WHEN present THEN 'ignored' ELSE 'inserted' END
                WHEN present THEN 'matched'
                ELSE 'not_found' END AS outcome
    FROM commands
)
SELECT command_seq, outcome,
       CASE WHEN outcome <> 'rejected' THEN coalesce(
            last_value(CASE WHEN outcome IN ('inserted', 'matched') THEN command <> 'deactivate' END
                       IGNORE NULLS) OVER (PARTITION BY ticker, exchange ORDER BY command_seq),
            was_active) END AS is_active
FROM judged
