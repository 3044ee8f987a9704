WITH used AS (
    SELECT zone_name, measure, value, count(*) AS n
    FROM measure_values JOIN lookup ON locationid = pulocationid
    WHERE c3 AND isfinite(trip_miles) AND zone_name IS NOT NULL
    GROUP BY ALL
),
curves AS (
    SELECT zone_name, measure, stddev_samp(value) * pow(count(*), -0.2) AS h,
        min(value) - 3 * h AS low, max(value) + 3 * h AS high, unnest(range(200)) AS grid_index
    FROM (SELECT *, unnest(range(n)) FROM used)
    GROUP BY zone_name, measure
    HAVING min(value) < max(value)
),
grid AS (
    SELECT *, low + (high - low) * grid_index / 199 AS x FROM curves
)
SELECT zone_name, measure, grid_index::INT AS grid_index, x,
    sum(n * exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi())))
        / (SELECT sum(n) FROM used WHERE measure = 'trip_miles') AS density
FROM grid JOIN used USING (zone_name, measure)
GROUP BY zone_name, measure, grid_index, x
