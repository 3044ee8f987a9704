SELECT 'raw' AS stage, unnest([0.95, 0.99, 0.999]::DOUBLE[]) AS p, count(*) AS n,
    unnest(quantile_cont(trip_miles, [0.95, 0.99, 0.999]::DOUBLE[])) AS value
FROM trips
WHERE isfinite(trip_miles)
