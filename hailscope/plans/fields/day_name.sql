SELECT request_datetime, day_of_week FROM trips
