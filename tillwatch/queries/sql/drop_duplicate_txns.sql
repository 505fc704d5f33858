-- uses: history_without_nan, first_bookings
SELECT * FROM first_bookings
