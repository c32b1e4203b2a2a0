SELECT m.ticker, m.exchange, m.is_active, b.*, p.*, r.*, a.*
FROM monitored_assets m,
LATERAL (SELECT count(DISTINCT ts) AS bars, max(ts) AS last_bar_at
         FROM archive_bars WHERE ticker = m.ticker AND exchange = m.exchange) b,
LATERAL (SELECT count(*) AS ledger_months, count(*) FILTER (uploaded IS NOT true) AS months_not_uploaded
         FROM collection_progress WHERE ticker = m.ticker AND exchange = m.exchange) p,
LATERAL (SELECT count(*) FILTER (status = 'failed') AS failed_runs, last(status ORDER BY run_id) AS last_status
         FROM collection_runs WHERE ticker = m.ticker AND exchange = m.exchange) r,
LATERAL (SELECT count(DISTINCT request_id) AS responses,
                count(DISTINCT request_id) FILTER (coalesce(status_code >= 400, true)) AS failed_responses
         FROM api_responses WHERE ticker = m.ticker AND exchange = m.exchange) a
