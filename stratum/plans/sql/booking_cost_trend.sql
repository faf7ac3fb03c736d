SELECT booking_date, hotel, booking_reference, cost,
       avg(cost) OVER w AS thirty_day_avg_cost,
       cost - avg(cost) OVER w AS diff_btw_actual_avg
FROM ({bookings_enriched}) e
WINDOW w AS (ORDER BY booking_date, booking_reference ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
