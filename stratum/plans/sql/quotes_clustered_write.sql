SELECT run_date, ticker, open, high, low, close, volume FROM stock_quotes
