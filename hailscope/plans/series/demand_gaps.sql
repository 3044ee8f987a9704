SELECT locationid, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*)::INT AS gap_hours
FROM (
    SELECT *, hour_number - row_number() OVER (PARTITION BY locationid ORDER BY hour_start) AS run
    FROM hourly
    WHERE trips = 0
)
GROUP BY locationid, run
HAVING count(*) >= 3
