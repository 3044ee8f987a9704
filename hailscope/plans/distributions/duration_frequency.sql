SELECT trip_duration, count(*) AS trips FROM trips WHERE trip_time IS NOT NULL GROUP BY ALL
