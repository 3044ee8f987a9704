SELECT request_date, pulocationid,
    count(*) AS trips,
    count(DISTINCT source_file)::INT AS source_files
FROM trips
WHERE request_date IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
