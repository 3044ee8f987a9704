SELECT source_file, request_datetime, pulocationid, trip_miles, trip_time, base_passenger_fare,
    airport_fee, hour_of_day, day_index, day_of_week, weekend, request_date, year_month,
    month_of_year, trip_duration, locationid, borough, zone_name
FROM placed_trips
