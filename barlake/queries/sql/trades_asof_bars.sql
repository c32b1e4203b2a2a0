SELECT trade_id, b.ts AS bar_ts, b.close AS bar_close, price / b.close AS price_ratio
FROM (SELECT DISTINCT *, ts - INTERVAL 1 MINUTE AS cutoff FROM trade_ticks) t
ASOF LEFT JOIN priced_bars b ON b.ticker = t.ticker AND b.exchange = t.exchange AND t.cutoff >= b.ts
