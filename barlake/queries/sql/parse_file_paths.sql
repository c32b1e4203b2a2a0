SELECT store, path, ticker, exchange, year, month FROM month_files
