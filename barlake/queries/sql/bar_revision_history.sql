WITH compared AS (
    SELECT *, measures IS DISTINCT FROM
              lag(measures) OVER (PARTITION BY ticker, exchange, ts ORDER BY batch_seq, pos) AS starts
    FROM (SELECT *, struct_pack(open, high, low, close, volume, volume_notional, trades_done) AS measures
          FROM accepted)
), versions AS (
    SELECT ticker, exchange, ts, version, min(close) AS close, min(volume) AS volume,
           count(*) AS deliveries, first(received_at ORDER BY batch_seq, pos) AS valid_from
    FROM (SELECT *, (sum(starts::INT)
                     OVER (PARTITION BY ticker, exchange, ts ORDER BY batch_seq, pos))::INT AS version
          FROM compared)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER later AS valid_to, lead(version) OVER later IS NULL AS is_current
FROM versions
WINDOW later AS (PARTITION BY ticker, exchange, ts ORDER BY version)
