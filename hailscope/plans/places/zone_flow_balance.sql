SELECT locationid, isodow(moment) >= 6 AS weekend, hour(moment)::INT AS hour_of_day,
    count(*) FILTER (requested) AS requests,
    count(*) FILTER (NOT requested) AS dropoffs,
    (dropoffs - requests) / if(weekend, 16, 44) AS surplus_per_day
FROM (
    SELECT pulocationid AS locationid, request_datetime AS moment, true AS requested FROM file_rows
    UNION ALL SELECT dolocationid, dropoff_datetime, false FROM file_rows
)
WHERE locationid IS NOT NULL AND moment >= '2024-01-01' AND moment < '2024-03-01'
GROUP BY locationid, weekend, hour_of_day
