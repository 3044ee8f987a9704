SELECT
    CASE WHEN coalesce(isnan(trip_miles), true) THEN 'missing'
        WHEN trip_miles < 50 THEN 'pass' ELSE 'fail' END AS distance_rule,
    CASE WHEN trip_duration IS NULL THEN 'missing'
        WHEN trip_duration <= 180 THEN 'pass' ELSE 'fail' END AS duration_rule,
    CASE WHEN coalesce(isnan(base_passenger_fare), true) THEN 'missing'
        WHEN base_passenger_fare > 0 AND base_passenger_fare < 150 THEN 'pass'
        ELSE 'fail' END AS fare_rule,
    outcome,
    count(*) AS trips
FROM trips
GROUP BY ALL
