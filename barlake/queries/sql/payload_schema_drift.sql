SELECT date_trunc('month', fetched_at)::DATE AS fetch_month, field,
       CASE kind WHEN 'VARCHAR' THEN 'string'
                 WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                 ELSE lower(kind) END AS json_type,
       count(*) AS entries, count(DISTINCT request_id) AS responses,
       field IN ('date', 'timestamp', 'open', 'high', 'low', 'close',
                 'volume', 'volumeNotional', 'tradesDone') AS known
FROM (SELECT *, unnest(json_keys(entry)) AS field, unnest(json_type(entry, '$.*')) AS kind
      FROM raw_entries)
GROUP BY ALL
