SELECT b.trade_id AS buy_trade_id, b.trade_date AS buy_date, b.trader_name, b.desk, b.ticker, b.quantity,
       b.price AS buy_price, s.trade_id AS sell_trade_id, s.trade_date AS sell_date, s.price AS sell_price,
       s.notes AS sell_notes, (s.price - b.price) * b.quantity AS pnl, (s.price - b.price) * b.quantity AS pnl_usd
FROM trade_book b JOIN trade_book s
  ON b.ticker = s.ticker AND b.trader_name = s.trader_name AND b.trade_date <= s.trade_date
WHERE b.desk = 'Equity Desk' AND s.desk = 'Equity Desk' AND b.trade_type = 'BUY' AND s.trade_type = 'SELL'
