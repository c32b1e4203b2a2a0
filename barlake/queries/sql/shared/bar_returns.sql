-- Priced bars with their return since the bar exactly a minute earlier, if there is one.
SELECT b.*, ln(b.close / a.close) AS minute_return
FROM priced_bars b
LEFT JOIN priced_bars a
  ON a.ticker = b.ticker AND a.exchange = b.exchange AND a.ts = b.ts - INTERVAL 1 MINUTE
