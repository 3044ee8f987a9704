SELECT base_code,
    count(*) AS trips,
    count(gap) AS compared,
    count(*) FILTER (gap > 60000000) AS mismatched,
    count(gap) FILTER (trip_duration > 180) AS long_trips,
    count(*) FILTER (gap > 60000000 AND trip_duration > 180) AS long_mismatched
FROM (
    SELECT *,
        abs(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) - trip_time::HUGEINT * 1000000)
            AS gap
    FROM trips
)
WHERE base_code IS NOT NULL
GROUP BY ALL
