SELECT trade_id, trade_date, booked_at, desk, ticker, datediff('day', trade_date, CAST(booked_at AS DATE)) AS days_late
FROM trade_book WHERE datediff('day', trade_date, CAST(booked_at AS DATE)) > 1
