SELECT ticker, exchange, year, month, 'data/' || own_key AS local_path, own_key AS object_key
FROM keyed_ledger
