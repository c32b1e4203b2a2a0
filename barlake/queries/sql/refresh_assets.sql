WITH times AS (
    SELECT ticker, exchange, ts, bool_and(is_new) AS is_new
    FROM (SELECT ticker, exchange, ts, false AS is_new FROM stored_bars
          UNION ALL
          SELECT ticker, exchange, ts, true FROM accepted
          WHERE ts::DATE BETWEEN DATE '2023-03-16' AND DATE '2024-03-10')
    GROUP BY ALL
)
SELECT ticker, exchange, start_date, end_date, status, records_fetched,
       count(*) FILTER (is_new) AS new_bars, count(ts) AS stored_records, error_message
FROM refresh_runs LEFT JOIN times USING (ticker, exchange)
GROUP BY ALL
