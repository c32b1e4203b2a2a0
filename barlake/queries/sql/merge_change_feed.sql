SELECT * FROM (
    SELECT ticker, exchange, ts,
           CASE WHEN s.row_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           CASE WHEN s.row_id IS NOT NULL THEN concat_ws(',',
                CASE WHEN n.open IS DISTINCT FROM s.open THEN 'open' END,
                CASE WHEN n.high IS DISTINCT FROM s.high THEN 'high' END,
                CASE WHEN n.low IS DISTINCT FROM s.low THEN 'low' END,
                CASE WHEN n.close IS DISTINCT FROM s.close THEN 'close' END,
                CASE WHEN n.volume IS DISTINCT FROM s.volume THEN 'volume' END,
                CASE WHEN n.volume_notional IS DISTINCT FROM s.volume_notional THEN 'volume_notional' END,
                CASE WHEN n.trades_done IS DISTINCT FROM s.trades_done THEN 'trades_done' END)
           END AS changed_columns,
           s.close AS old_close, n.close AS new_close
    FROM new_bars n LEFT JOIN stored_bars s USING (ticker, exchange, ts)
)
WHERE changed_columns IS DISTINCT FROM ''
