SELECT request_datetime, request_date FROM trips
