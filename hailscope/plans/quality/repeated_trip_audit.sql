SELECT base_code, request_datetime, pickup_datetime, pulocationid, jan_rows, feb_rows,
    jan_rows + feb_rows - 1 AS surplus_rows
FROM (
    SELECT * EXCLUDE (source_file, airport_fee),
        count(*) FILTER (source_file = 'trips_jan') AS jan_rows,
        count(*) FILTER (source_file = 'trips_feb') AS feb_rows
    FROM file_rows
    GROUP BY ALL
)
WHERE jan_rows + feb_rows > 1
