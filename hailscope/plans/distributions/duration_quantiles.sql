SELECT stage, unnest([0.95, 0.99, 0.999]::DOUBLE[]) AS p, count(trip_duration) AS n,
    unnest(quantile_cont(trip_duration::DOUBLE, [0.95, 0.99, 0.999]::DOUBLE[])) AS value
FROM (VALUES ('raw'), ('c1'), ('c2')) AS stages(stage)
LEFT JOIN (
    SELECT unnest(['raw', if(c1, 'c1', NULL), if(c2, 'c2', NULL)]) AS stage, trip_duration
    FROM trips
) USING (stage)
GROUP BY stage
