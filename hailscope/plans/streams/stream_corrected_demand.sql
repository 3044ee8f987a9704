SELECT pulocationid, requested_at::DATE AS request_date, count(*) AS trips
FROM rides
WHERE pulocationid IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
