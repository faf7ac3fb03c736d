SELECT source_table, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
SELECT 'trade_book' AS source_table, 'trade_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE trade_id IS NULL) AS failures FROM trade_book
UNION ALL SELECT 'trade_book', 'trade_date', 'not_null', count(*) FILTER (WHERE trade_date IS NULL) FROM trade_book
UNION ALL SELECT 'stock_quotes', 'run_date', 'not_null', count(*) FILTER (WHERE run_date IS NULL) FROM stock_quotes
UNION ALL SELECT 'stock_quotes', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM stock_quotes
UNION ALL SELECT 'fx_quotes', 'run_date', 'not_null', count(*) FILTER (WHERE run_date IS NULL) FROM fx_quotes
UNION ALL SELECT 'fx_quotes', 'currency_pair_name', 'not_null', count(*) FILTER (WHERE currency_pair_name IS NULL) FROM fx_quotes
UNION ALL SELECT 'desk_targets', 'region', 'not_null', count(*) FILTER (WHERE region IS NULL) FROM desk_targets
UNION ALL SELECT 'desk_targets', 'desk', 'not_null', count(*) FILTER (WHERE desk IS NULL) FROM desk_targets
UNION ALL SELECT 'desk_targets', 'target_allocation', 'not_null', count(*) FILTER (WHERE target_allocation IS NULL) FROM desk_targets
UNION ALL SELECT 'trade_book', 'trade_id', 'unique',
  (SELECT count(*) FROM (SELECT trade_id FROM trade_book WHERE trade_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
) checks
