WITH daily AS (
    SELECT ticker, exchange, ts::DATE AS bar_date, arg_max(close, ts) AS close,
           count(minute_return) AS minute_returns,
           sqrt(sum(minute_return * minute_return)) AS realized_volatility
    FROM bar_returns GROUP BY ALL
)
SELECT d.ticker, d.exchange, d.bar_date, d.close, ln(d.close / p.close) AS log_return,
       d.minute_returns, d.realized_volatility
FROM daily d
LEFT JOIN daily p ON p.ticker = d.ticker AND p.exchange = d.exchange AND p.bar_date = d.bar_date - 1
