SELECT request_date,
    count(*) FILTER (filed) AS file_trips,
    count(*) FILTER (NOT filed) AS feed_trips,
    count(*) AS trips
FROM (
    SELECT request_date, true AS filed FROM trips
    UNION ALL SELECT requested_at::DATE, false FROM rides
)
WHERE request_date IS NOT NULL
GROUP BY ALL
