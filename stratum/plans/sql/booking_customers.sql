SELECT id, first_name, last_name, birthdate FROM hotel_guests
