SELECT 'c2' AS stage, unnest([0.95, 0.99, 0.999]::DOUBLE[]) AS p, count(*) AS n,
    unnest(quantile_cont(base_passenger_fare, [0.95, 0.99, 0.999]::DOUBLE[])) AS value
FROM trips
WHERE c2 AND isfinite(base_passenger_fare)
