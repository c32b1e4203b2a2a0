SELECT ticker, exchange, ts, row_id IS NOT NULL AS maybe_stored
FROM new_bars LEFT JOIN stored_bars USING (ticker, exchange, ts)
