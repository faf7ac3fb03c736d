WITH bookings AS (
  SELECT *, min(booked_at) OVER (PARTITION BY trade_id) AS first_booked,
         row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) AS newest
  FROM trade_book)
SELECT trade_id, trade_date, trader_name, desk, ticker, quantity, price, trade_type, notes, booked_at,
       booked_at > first_booked AS amended
FROM bookings WHERE newest = 1 AND ticker IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
