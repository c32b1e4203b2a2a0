SELECT bar_date, side,
       row_number() OVER (PARTITION BY bar_date, side
                          ORDER BY CASE side WHEN 'gainer' THEN -ratio ELSE ratio END,
                                   ticker, exchange)::INT AS place,
       ticker, exchange, first_close, last_close, ratio
FROM (SELECT ts::DATE AS bar_date, ticker, exchange,
             arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close,
             last_close / first_close AS ratio,
             CASE WHEN ratio > 1 THEN 'gainer' ELSE 'loser' END AS side
      FROM priced_bars GROUP BY bar_date, ticker, exchange)
WHERE ratio <> 1
QUALIFY place <= 10
