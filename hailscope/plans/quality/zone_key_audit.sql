SELECT pulocationid AS locationid,
    CASE WHEN pulocationid IS NULL THEN 'null_key'
        WHEN placed_trips.locationid IS NULL THEN 'unknown_key'
        WHEN borough IS NULL THEN 'no_borough'
        ELSE 'ok' END AS status,
    count(*) AS trips
FROM placed_trips
GROUP BY ALL
UNION ALL
SELECT locationid, 'unused', 0 FROM lookup ANTI JOIN trips ON locationid = pulocationid
