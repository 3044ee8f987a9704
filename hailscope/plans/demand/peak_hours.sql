WITH counts AS (
    SELECT weekend, hour_of_day, count(*) AS trips
    FROM trips
    WHERE hour_of_day IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts AS own
WHERE NOT EXISTS (
    FROM counts AS other
    WHERE other.weekend = own.weekend
        AND abs(other.hour_of_day - own.hour_of_day) IN (1, 23)
        AND other.trips >= own.trips
)
