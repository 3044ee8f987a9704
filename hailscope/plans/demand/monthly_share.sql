SELECT year_month,
    count(*) AS trips,
    (SELECT count(request_datetime) FROM trips) AS total_trips,
    count(*) / (SELECT count(request_datetime) FROM trips) AS share
FROM trips
WHERE year_month IS NOT NULL
GROUP BY year_month
