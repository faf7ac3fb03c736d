SELECT run_date, currency_pair_name, open AS open_rate, high AS high_rate, low AS low_rate, close AS close_rate
FROM fx_quotes WHERE run_date >= DATE '2024-01-01'
