SELECT request_datetime, pulocationid, borough, trip_miles, trip_duration, base_passenger_fare,
    outcome
FROM placed_trips
