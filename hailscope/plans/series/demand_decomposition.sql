WITH trends AS (
    SELECT *,
        (
            sum(trips) OVER (timeline ROWS BETWEEN 83 PRECEDING AND 83 FOLLOWING)
            + (lag(trips, 84) OVER timeline + lead(trips, 84) OVER timeline) / 2
        ) / 168 AS trend
    FROM hourly
    WINDOW timeline AS (PARTITION BY locationid ORDER BY hour_start)
),
cycles AS (
    SELECT locationid, day_index, hour_of_day,
        avg(trips - trend) - avg(avg(trips - trend)) OVER (PARTITION BY locationid) AS seasonal
    FROM trends
    GROUP BY locationid, day_index, hour_of_day
)
SELECT locationid, hour_start, trips, trend, seasonal, trips - trend - seasonal AS remainder
FROM trends JOIN cycles USING (locationid, day_index, hour_of_day)
