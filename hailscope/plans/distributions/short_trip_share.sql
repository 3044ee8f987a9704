SELECT count(*) AS trips,
    count(*) FILTER (trip_miles < 15 AND trip_time < 1800) AS short_trips,
    short_trips / nullif(count(*), 0) AS share
FROM trips
