SELECT request_datetime, day_index FROM trips
