SELECT trip_ref, message_id, received_at, request_text, pulocationid, trip_miles, trip_time,
    base_passenger_fare
FROM rides
