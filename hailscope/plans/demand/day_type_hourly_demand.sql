SELECT number::INT AS hour_of_day,
    count(*) FILTER (weekend) AS weekend_trips,
    count(*) FILTER (NOT weekend) AS weekday_trips,
    weekend_trips / 16 AS weekend_per_day,
    weekday_trips / 44 AS weekday_per_day,
    weekend_per_day / nullif(weekday_per_day, 0) AS weekend_ratio
FROM range(24) AS hours(number)
LEFT JOIN (FROM trips WHERE year_month IN ('2024-01-01', '2024-02-01')) AS inside
    ON inside.hour_of_day = number
GROUP BY number
