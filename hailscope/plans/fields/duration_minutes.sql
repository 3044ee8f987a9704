SELECT trip_time, trip_duration FROM trips
