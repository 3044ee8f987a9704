WITH event_hours AS (
    SELECT DISTINCT locationid, hour_start, 'event' AS event
    FROM period_hours
    JOIN venue_events ON starts_at < hour_start + INTERVAL 1 HOUR AND ends_at > hour_start
    WHERE ends_at > starts_at
),
hours AS (
    SELECT *,
        CASE WHEN hour_start::DATE IN (SELECT holiday_date FROM holidays)
            THEN if(event IS NULL, 'holiday', 'both')
            ELSE event END AS occasion
    FROM hourly LEFT JOIN event_hours USING (locationid, hour_start)
),
ordinary AS (
    SELECT locationid, weekend, hour_of_day, avg(trips) AS expected
    FROM hours
    WHERE occasion IS NULL
    GROUP BY ALL
)
SELECT locationid, occasion, count(*) AS hours, sum(trips)::BIGINT AS trips,
    sum(expected) AS expected_trips, sum(trips) / nullif(sum(expected), 0) AS uplift
FROM hours JOIN ordinary USING (locationid, weekend, hour_of_day)
WHERE occasion IS NOT NULL
GROUP BY ALL
