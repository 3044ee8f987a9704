SELECT request_datetime, pulocationid, day_of_week, trip_miles, trip_duration, base_passenger_fare,
    zone_name
FROM placed_trips
WHERE c3
