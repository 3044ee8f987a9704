SELECT locationid, hour_start, trips, hour_of_day, day_index, weekend,
    lag(trips, 1) OVER timeline AS lag_1,
    lag(trips, 24) OVER timeline AS lag_24,
    lag(trips, 168) OVER timeline AS lag_168,
    if(hour_number >= 24, avg(trips) OVER last_day, NULL) AS mean_24,
    if(hour_number >= 168, avg(trips) OVER last_week, NULL) AS mean_168,
    if(hour_number >= 24, stddev_samp(trips) OVER last_day, NULL) AS std_24
FROM hourly
WINDOW timeline AS (PARTITION BY locationid ORDER BY hour_start),
    last_day AS (timeline ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last_week AS (timeline ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
