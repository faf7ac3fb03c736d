SELECT * FROM ({trade_pnl}) t WHERE desk = 'Equity Desk'
