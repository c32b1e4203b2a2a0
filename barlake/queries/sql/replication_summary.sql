SELECT attempted_at::DATE AS attempt_date, ticker, exchange,
       count(*) FILTER (success) AS copied, count(*) FILTER (NOT success) AS failed,
       count(DISTINCT (year, month)) AS months,
       string_agg(format('data/{0}/{1}/{2}/{3:02d}/{0}_{1}_{2}{3:02d}.parquet: {4}',
                         ticker, exchange, year, month, coalesce(error_message, 'Unknown error')),
                  '; ' ORDER BY attempt_seq) FILTER (NOT success) AS failures
FROM attempts
GROUP BY ALL
