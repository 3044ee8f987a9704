WITH usual AS (
    SELECT pulocationid, weekend, hour_of_day, count(*) / if(weekend, 8, 23) AS mean_trips
    FROM trips
    WHERE source_file = 'trips_jan' AND year_month = '2024-01-01'
    GROUP BY pulocationid, weekend, hour_of_day
)
SELECT pulocationid, hour_start, count(*) AS trips, coalesce(mean_trips, 0) AS usual_trips
FROM trips LEFT JOIN usual USING (pulocationid, weekend, hour_of_day)
WHERE source_file = 'trips_feb' AND year_month = '2024-02-01' AND pulocationid IS NOT NULL
GROUP BY pulocationid, hour_start, mean_trips
HAVING count(*) >= 3 AND count(*) > 2 * usual_trips
