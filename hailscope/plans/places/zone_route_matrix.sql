SELECT pulocationid, dolocationid,
    origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share,
    count(*) FILTER (usable) AS clean_trips,
    median(trip_miles) FILTER (usable) AS median_miles,
    median(trip_duration::DOUBLE) FILTER (usable) AS median_duration,
    median(base_passenger_fare) FILTER (usable) AS median_fare
FROM (SELECT *, c3 AND isfinite(trip_miles) AS usable FROM trips)
LEFT JOIN lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN lookup AS destination ON destination.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid, origin.borough, destination.borough
