SELECT b.id, g.first_name, g.last_name, g.birthdate, b.booking_reference, b.hotel, b.booking_date, b.cost
FROM hotel_bookings b JOIN hotel_guests g ON b.id = g.id
