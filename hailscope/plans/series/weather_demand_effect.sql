WITH hours AS (
    SELECT borough, hour_start, hour_of_day, weekend, wet, sum(trips) AS trips
    FROM hourly
    JOIN (
        SELECT borough, date_trunc('hour', observed_at) AS hour_start,
            bool_or(precipitation_mm > 0) AS wet
        FROM weather_readings
        WHERE isfinite(precipitation_mm)
        GROUP BY ALL
    ) USING (borough, hour_start)
    GROUP BY ALL
),
dry AS (
    SELECT borough, hour_of_day, weekend, avg(trips) AS expected
    FROM hours
    WHERE NOT wet
    GROUP BY ALL
)
SELECT borough, count(*) AS wet_hours, sum(trips)::BIGINT AS wet_trips,
    sum(expected) AS expected_trips, wet_trips / nullif(expected_trips, 0) AS uplift
FROM hours JOIN dry USING (borough, hour_of_day, weekend)
WHERE wet
GROUP BY borough
