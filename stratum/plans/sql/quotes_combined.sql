SELECT 'stock_quotes' AS source_relation, run_date, ticker, NULL AS currency_pair_name, open, high, low, close, volume FROM stock_quotes
UNION ALL
SELECT 'fx_quotes', run_date, NULL, currency_pair_name, open, high, low, close, NULL FROM fx_quotes
