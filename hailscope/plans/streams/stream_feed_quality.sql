SELECT date_trunc('hour', received_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (requested_at IS NULL) AS bad_times,
    count(*) FILTER (received_at > requested_at + INTERVAL 2 HOURS) AS late,
    count(*) - count(*) FILTER (
        trip_miles < 50 AND trip_time < 10860
        AND base_passenger_fare > 0 AND base_passenger_fare < 150
    ) AS outliers
FROM (SELECT DISTINCT ON (message_id) * FROM deliveries)
GROUP BY ALL
