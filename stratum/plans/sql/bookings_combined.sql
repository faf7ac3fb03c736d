SELECT feed AS source_relation, id, booking_reference, hotel, booking_date, cost FROM hotel_bookings
