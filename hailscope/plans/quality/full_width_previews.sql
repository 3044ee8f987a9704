WITH shown AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY stage
            ORDER BY request_datetime, pulocationid, trip_miles, trip_time, base_passenger_fare,
                airport_fee, base_code, dolocationid, dropoff_datetime, on_scene_datetime,
                operator_code, pickup_datetime, shared_request_flag, tip_amount, tolls,
                total_amount, locationid
        )::INT AS position
    FROM (
        SELECT 'trips' AS stage, * FROM file_rows
        UNION ALL BY NAME SELECT 'zones' AS stage, * FROM lookup
        UNION ALL BY NAME SELECT 'joined' AS stage, * EXCLUDE (trip_duration) FROM placed_trips
        UNION ALL BY NAME SELECT 'clean' AS stage, * FROM placed_trips WHERE c3
    )
)
SELECT stage, position, operator_code, base_code, request_datetime, on_scene_datetime,
    pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, trip_time,
    base_passenger_fare, tolls, tip_amount, total_amount, shared_request_flag, airport_fee,
    hour_of_day, day_of_week, weekend, request_date, locationid, borough, zone_name, service_zone,
    month_of_year, trip_duration
FROM shown
WHERE position <= if(stage = 'clean', 1, 5)
