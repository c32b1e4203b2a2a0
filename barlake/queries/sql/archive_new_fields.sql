SELECT ticker, exchange, ts, field, value
FROM (SELECT ticker, exchange, ts, field, entry ->> ('$."' || field || '"') AS value
      FROM (SELECT b.ticker, b.exchange, ts, entry, unnest(json_keys(entry)) AS field
            FROM fetched_bars b JOIN raw_entries USING (request_id, pos))
      WHERE field NOT IN ('date', 'timestamp', 'ticker', 'exchange', 'open', 'high', 'low', 'close',
                          'volume', 'volumeNotional', 'tradesDone')
      UNION ALL
      SELECT ticker, exchange, ts, 'note', note
      FROM stored_bars ANTI JOIN fetched_bars USING (ticker, exchange, ts))
WHERE value IS NOT NULL
