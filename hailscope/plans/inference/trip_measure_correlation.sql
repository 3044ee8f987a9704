WITH pairs AS (
    SELECT unnest(['trip_miles', 'trip_miles', 'trip_duration']) AS x_name,
        unnest(['trip_duration', 'base_passenger_fare', 'base_passenger_fare']) AS y_name,
        unnest([1, 2, 3]) AS pair
),
points AS (
    SELECT unnest([1, 2, 3]) AS pair,
        unnest([trip_miles, trip_miles, trip_duration]) AS x,
        unnest([trip_duration, base_passenger_fare, base_passenger_fare]) AS y
    FROM trips
    WHERE c3 AND isfinite(trip_miles)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY pair ORDER BY x)
            + count(*) OVER (PARTITION BY pair, x) / 2 AS x_rank,
        rank() OVER (PARTITION BY pair ORDER BY y)
            + count(*) OVER (PARTITION BY pair, y) / 2 AS y_rank
    FROM points
)
SELECT x_name, y_name, count(x) AS trips,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM pairs LEFT JOIN ranked USING (pair)
GROUP BY x_name, y_name
