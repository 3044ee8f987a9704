SELECT request_datetime, year_month FROM trips
