WITH ride_hours AS (
    SELECT borough, pickup_datetime AS starts, starts + to_seconds(trip_time) AS ends,
        unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start
    FROM placed_trips
    WHERE borough IS NOT NULL AND trip_time > 0 AND trip_time < 10860
),
parts AS (
    SELECT borough, hour_start, greatest(starts, hour_start) AS since,
        least(ends, hour_start + INTERVAL 1 HOUR) AS until
    FROM ride_hours
),
loads AS (
    SELECT borough, hour_start, moment,
        sum(sum(step)) OVER (PARTITION BY borough, hour_start ORDER BY moment)::BIGINT AS under_way
    FROM (SELECT *, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM parts)
    GROUP BY borough, hour_start, moment
)
SELECT borough, hour_start, under_way AS peak_rides, moment AS peak_at, mean_rides
FROM loads
JOIN (
    SELECT borough, hour_start, sum(epoch_us(until) - epoch_us(since)) / 3600e6 AS mean_rides
    FROM parts
    GROUP BY ALL
) USING (borough, hour_start)
QUALIFY row_number() OVER (PARTITION BY borough, hour_start ORDER BY under_way DESC, moment) = 1
