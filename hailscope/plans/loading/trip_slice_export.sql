SELECT request_datetime, pulocationid, trip_miles, trip_time, base_passenger_fare
FROM trips
WHERE month_of_year = 1 AND weekend
