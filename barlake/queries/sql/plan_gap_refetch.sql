WITH present AS (
    SELECT DISTINCT ticker, exchange, ts::DATE AS d
    FROM stored_bars JOIN monitored_assets USING (ticker, exchange) WHERE is_active
), wanted AS (
    SELECT ticker, exchange, unnest(generate_series(min(d), DATE '2024-03-09', INTERVAL 1 DAY))::DATE AS d
    FROM present GROUP BY ticker, exchange
), missing AS (
    SELECT *, d - row_number() OVER (PARTITION BY ticker, exchange ORDER BY d)::INT AS stretch
    FROM wanted ANTI JOIN present USING (ticker, exchange, d)
)
SELECT ticker, exchange, min(d) AS start_date, max(d) AS end_date, count(*)::INT AS days
FROM missing
GROUP BY ticker, exchange, stretch, date_trunc('month', d)
