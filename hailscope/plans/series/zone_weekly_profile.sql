SELECT *, mean_trips / nullif(sum(mean_trips) OVER (PARTITION BY locationid), 0) AS week_share
FROM (
    SELECT locationid, day_index, hour_of_day,
        sum(trips)::BIGINT AS trips, sum(trips) / if(day_index < 4, 9, 8) AS mean_trips
    FROM hourly
    GROUP BY locationid, day_index, hour_of_day
)
