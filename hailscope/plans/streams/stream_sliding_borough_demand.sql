SELECT borough, span_start, span_start + INTERVAL 1 HOUR AS span_end, count(*) AS trips
FROM (
    SELECT borough,
        time_bucket(INTERVAL 15 MINUTES, request_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS span_start
    FROM placed_trips
    WHERE borough IS NOT NULL AND request_datetime IS NOT NULL
)
GROUP BY ALL
