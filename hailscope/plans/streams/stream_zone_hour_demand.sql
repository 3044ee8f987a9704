SELECT pulocationid, hour_start, count(*) AS trips
FROM trips
WHERE pulocationid IS NOT NULL AND hour_start IS NOT NULL
GROUP BY ALL
