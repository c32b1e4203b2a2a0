WITH members AS (
    SELECT ticker, exchange,
           first_value(ticker) OVER market AS to_ticker, first_value(exchange) OVER market AS to_exchange
    FROM monitored_assets
    WINDOW market AS (
        PARTITION BY translate(ticker, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ /', 'abcdefghijklmnopqrstuvwxyz'),
                     translate(exchange, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ /', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY is_active IS NOT TRUE, asset_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER market > 1
)
SELECT to_ticker AS ticker, to_exchange AS exchange, ts, b.ticker AS from_ticker,
       b.exchange AS from_exchange, open, high, low, close, volume, volume_notional, trades_done, note
FROM archive_bars b JOIN members USING (ticker, exchange)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY to_ticker, to_exchange, ts ORDER BY row_id DESC) = 1
