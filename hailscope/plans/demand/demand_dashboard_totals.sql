SELECT year_month, borough, day_index, hour_of_day,
    count(*) AS trips,
    count(*) FILTER (c3) AS clean_trips,
    avg(trip_miles) FILTER (c3) AS mean_miles,
    avg(trip_duration) FILTER (c3) AS mean_duration,
    avg(base_passenger_fare) FILTER (c3) AS mean_fare
FROM placed_trips
WHERE borough IS NOT NULL AND request_datetime IS NOT NULL
GROUP BY CUBE (year_month, borough, day_index, hour_of_day)
HAVING count(*) > 0
