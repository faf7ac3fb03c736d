SELECT trade_id, trade_date, trader_name, desk, ticker, quantity, price, trade_type, notes FROM trade_book
