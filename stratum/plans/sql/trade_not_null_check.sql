SELECT *, concat_ws(',', CASE WHEN trade_id IS NULL THEN 'trade_id' END,
                         CASE WHEN trade_date IS NULL THEN 'trade_date' END) AS failed_columns
FROM trade_book WHERE trade_id IS NULL OR trade_date IS NULL
