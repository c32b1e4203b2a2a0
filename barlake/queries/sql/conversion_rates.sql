WITH RECURSIVE pairs AS (
    SELECT ticker, exchange, doc ->> '$[0].baseCurrency' AS base, doc ->> '$[0].quoteCurrency' AS quote
    FROM judged_responses
    WHERE json_type(doc, '$[0].baseCurrency') = 'VARCHAR' AND json_type(doc, '$[0].quoteCurrency') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY ticker, exchange ORDER BY request_id DESC) = 1
), quoted AS (
    SELECT ticker, exchange, base, quote, last(close ORDER BY ts, row_id) AS price
    FROM pairs JOIN archive_bars USING (ticker, exchange)
    WHERE ts IS NOT NULL AND close > 0
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT currency, via, first(worth ORDER BY ticker, exchange) AS worth
    FROM (SELECT ticker, exchange, base AS currency, quote AS via, price AS worth FROM quoted
          UNION ALL SELECT ticker, exchange, quote, base, 1 / price FROM quoted)
    GROUP BY ALL
), rates(currency, hops, via, rate) USING KEY (currency) AS (
    SELECT 'QUVO', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT l.currency, min(r.hops) + 1, min(l.via), arg_min(l.worth * r.rate, l.via)
    FROM rates r JOIN links l ON l.via = r.currency
    WHERE l.currency NOT IN (SELECT currency FROM recurring.rates)
    GROUP BY l.currency
)
SELECT * FROM rates
