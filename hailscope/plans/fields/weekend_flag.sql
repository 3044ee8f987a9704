SELECT request_datetime, weekend FROM trips
