WITH tails AS (
    SELECT 'miles_quantile' AS section,
        quantile_cont(trip_miles, [0.95, 0.99, 0.999]::DOUBLE[]) AS q
    FROM trips WHERE isfinite(trip_miles)
    UNION ALL
    SELECT 'duration_quantile', quantile_cont(trip_duration::DOUBLE, [0.95, 0.99, 0.999]::DOUBLE[])
    FROM trips WHERE c1
    UNION ALL
    SELECT 'fare_quantile', quantile_cont(base_passenger_fare, [0.95, 0.99, 0.999]::DOUBLE[])
    FROM trips WHERE c2 AND isfinite(base_passenger_fare)
)
SELECT 'rows' AS section,
    unnest(['raw', 'c1', 'c2', 'c3']) AS item,
    unnest([count(*), count(*) FILTER (c1), count(*) FILTER (c2), count(*) FILTER (c3)])::DOUBLE
        AS value
FROM trips
UNION ALL
SELECT 'month', strftime(year_month, '%Y-%m'), count(*)
FROM trips WHERE year_month IS NOT NULL GROUP BY ALL
UNION ALL
SELECT if(weekend, 'weekend_hour', 'weekday_hour'), strftime(request_datetime, '%H'), count(*)
FROM trips WHERE request_datetime IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'borough', borough, count(*) FROM placed_trips WHERE borough IS NOT NULL GROUP BY ALL
UNION ALL
SELECT section, unnest(['0.95', '0.99', '0.999']), unnest(q) FROM tails
