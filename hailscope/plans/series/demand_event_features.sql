WITH active AS (
    SELECT locationid, hour_start, count(*) AS listings, sum(expected_attendance) AS visitors
    FROM period_hours
    JOIN venue_events ON starts_at < hour_start + INTERVAL 1 HOUR AND ends_at > hour_start
    WHERE ends_at > starts_at
    GROUP BY ALL
)
SELECT locationid, hour_start, trips,
    EXISTS (FROM holidays WHERE holiday_date = hourly.hour_start::DATE) AS holiday,
    coalesce(listings, 0) AS active_events,
    coalesce(visitors, 0)::BIGINT AS attendance
FROM hourly LEFT JOIN active USING (locationid, hour_start)
