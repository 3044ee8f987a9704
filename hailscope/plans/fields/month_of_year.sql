SELECT request_datetime, month_of_year FROM trips
