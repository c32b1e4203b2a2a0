SELECT ticker, exchange, ts, batch_seq, close, volume,
       max(received_at) OVER (PARTITION BY ticker, exchange) AS last_received_at
FROM accepted JOIN monitored_assets USING (ticker, exchange)
WHERE is_active
QUALIFY row_number() OVER (PARTITION BY ticker, exchange ORDER BY ts DESC, batch_seq DESC, pos DESC) = 1
