WITH folds AS (
    SELECT *, unnest(['2024-02-02', '2024-02-09', '2024-02-16', '2024-02-23']::DATE[]) AS fold_start
    FROM hourly
),
known AS (
    SELECT locationid, fold_start, day_index, hour_of_day,
        arg_max(trips, hour_start)::DOUBLE AS last_week,
        avg(trips) AS weekly_mean,
        sum(sum(trips)) OVER own / sum(count(*)) OVER own AS zone_mean
    FROM folds
    WHERE hour_start < fold_start
    GROUP BY locationid, fold_start, day_index, hour_of_day
    WINDOW own AS (PARTITION BY locationid, fold_start)
)
SELECT locationid, fold_start, method,
    sum(trips)::BIGINT AS trips,
    avg(abs(trips - forecast)) AS mae,
    sqrt(avg(pow(trips - forecast, 2))) AS rmse,
    sum(abs(trips - forecast)) / nullif(sum(trips), 0) AS wape
FROM folds
JOIN (UNPIVOT known ON last_week, weekly_mean, zone_mean INTO NAME method VALUE forecast)
    USING (locationid, fold_start, day_index, hour_of_day)
WHERE hour_start >= fold_start AND hour_start < fold_start + 7
GROUP BY ALL
