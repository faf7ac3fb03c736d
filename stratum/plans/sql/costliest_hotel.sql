SELECT booking_reference, hotel, cost FROM ({bookings_enriched}) e
WHERE cost = (SELECT max(cost) FROM ({bookings_enriched}) m)
