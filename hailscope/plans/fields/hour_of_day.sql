SELECT request_datetime, hour_of_day FROM trips
