WITH features AS (
    SELECT locationid, trips, hour_of_day::DOUBLE AS hour_of_day, day_index::DOUBLE AS day_index,
        weekend::DOUBLE AS weekend,
        lag(trips, 1) OVER timeline::DOUBLE AS lag_1,
        lag(trips, 24) OVER timeline::DOUBLE AS lag_24,
        lag(trips, 168) OVER timeline::DOUBLE AS lag_168,
        temperature_c, precipitation_mm
    FROM hourly
    LEFT JOIN (
        SELECT borough, date_trunc('hour', observed_at) AS hour_start,
            max(temperature_c) FILTER (isfinite(temperature_c)) AS temperature_c,
            max(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS precipitation_mm
        FROM weather_readings
        GROUP BY ALL
    ) USING (borough, hour_start)
    WINDOW timeline AS (PARTITION BY locationid ORDER BY hour_start)
),
ranked AS (
    SELECT locationid, feature, x,
        rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS x_rank,
        rank() OVER (own ORDER BY trips) - rank() OVER (own ORDER BY trips DESC) AS y_rank
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (locationid, trips))))
    WINDOW own AS (PARTITION BY locationid, feature, x IS NULL)
)
SELECT locationid, feature, count(x) AS pairs,
    nullif(corr(x_rank, y_rank) FILTER (x IS NOT NULL), 'nan'::DOUBLE) AS rho
FROM ranked
GROUP BY ALL
