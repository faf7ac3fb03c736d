SELECT booking_date, hotel, count(id) AS count_bookings FROM ({bookings_enriched}) e GROUP BY 1, 2
