SELECT borough, weekend, hour_of_day, unnest([0.5, 0.9, 0.99]::DOUBLE[]) AS p, count(*) AS trips,
    count(*) FILTER (wait < 0) AS early_trips,
    unnest(quantile_cont(wait, [0.5, 0.9, 0.99]::DOUBLE[])) AS wait_seconds
FROM (SELECT *, trunc(epoch(pickup_datetime - request_datetime)) AS wait FROM placed_trips)
WHERE borough IS NOT NULL AND wait IS NOT NULL
GROUP BY borough, weekend, hour_of_day
