SELECT number::INT AS day_index,
    dayname(DATE '2024-01-01' + number::INT) AS day_of_week,
    count(request_datetime) AS trips
FROM range(7) AS days(number)
LEFT JOIN trips ON trips.day_index = number
GROUP BY number
