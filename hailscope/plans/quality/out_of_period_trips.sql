SELECT year_month, count(*) AS trips,
    min(request_datetime) AS first_request, max(request_datetime) AS last_request
FROM trips
WHERE year_month NOT IN ('2024-01-01', '2024-02-01')
GROUP BY ALL
