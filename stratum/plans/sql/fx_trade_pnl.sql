SELECT * FROM ({trade_pnl}) t WHERE desk = 'FX Desk'
