WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, zone_name,
        trip_miles, trip_duration::DOUBLE AS trip_duration, base_passenger_fare
    FROM placed_trips
    WHERE c3 AND isfinite(trip_miles) AND zone_name IS NOT NULL
),
points AS (
    UNPIVOT used ON trip_miles, trip_duration, base_passenger_fare INTO NAME measure VALUE value
),
edges AS (
    SELECT measure, bin::INT AS bin, low + bin * ((high - low) / 50) AS edge
    FROM (
        SELECT measure, unnest(range(50)) AS bin,
            min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM points
        GROUP BY measure
    )
),
binned AS (
    SELECT trip, zone_name, points.measure, bin
    FROM points ASOF JOIN edges ON points.measure = edges.measure AND value >= edge
)
SELECT x.zone_name, x.measure AS x_name, y.measure AS y_name, x.bin AS x_bin, y.bin AS y_bin,
    count(*) AS n
FROM binned AS x JOIN binned AS y USING (trip)
WHERE x.measure > y.measure
GROUP BY ALL
