SELECT run_date, ticker, open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume
FROM stock_quotes WHERE run_date >= DATE '2024-01-01'
