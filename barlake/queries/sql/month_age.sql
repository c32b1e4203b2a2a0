SELECT ticker, exchange, year, month, age_months FROM keyed_ledger
