WITH latest AS (
    SELECT *
    FROM period_hours
    JOIN weather_readings ON observed_at BETWEEN hour_start - INTERVAL 3 HOURS AND hour_start
    QUALIFY row_number() OVER (
        PARTITION BY borough, hour_start ORDER BY observed_at DESC, reading_id DESC
    ) = 1
)
SELECT locationid, hour_start, trips, reading_id,
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(precipitation_mm), NULL, precipitation_mm) AS precipitation_mm,
    if(isnan(wind_kmh), NULL, wind_kmh) AS wind_kmh
FROM hourly LEFT JOIN latest USING (borough, hour_start)
