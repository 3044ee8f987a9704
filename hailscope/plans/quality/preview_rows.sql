SELECT stage,
    row_number() OVER (
        PARTITION BY stage
        ORDER BY request_datetime, pulocationid, trip_miles, trip_time, base_passenger_fare
    )::INT AS position,
    request_datetime, pulocationid, trip_miles, trip_time, base_passenger_fare
FROM (SELECT 'raw' AS stage, * FROM trips UNION ALL SELECT 'clean', * FROM trips WHERE c3)
QUALIFY position <= 5
