SELECT row_id, rule, ticker, exchange, ts
FROM (SELECT *, unnest([
        CASE WHEN ts IS NULL THEN 'null_time' END,
        CASE WHEN ts <> date_trunc('minute', ts) THEN 'off_minute' END,
        CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                  OR volume_notional IS NULL OR trades_done IS NULL THEN 'null_measure' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close
             THEN 'bad_range' END,
        CASE WHEN volume < 0 OR volume_notional < 0 OR trades_done < 0 THEN 'negative_amount' END
      ]) AS rule FROM archive_bars)
WHERE rule IS NOT NULL
