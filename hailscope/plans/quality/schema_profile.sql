WITH jan AS (
    SELECT column_name, row_number() OVER () AS place, lower(column_type) AS kind
    FROM (DESCRIBE trips_jan)
),
feb AS (
    SELECT column_name, row_number() OVER () AS place, lower(column_type) AS kind
    FROM (DESCRIBE trips_feb)
),
combined AS (
    SELECT column_name, row_number() OVER () AS place, lower(column_type) AS kind
    FROM (
        DESCRIBE SELECT *, 0 AS hour_of_day, '' AS day_of_week, true AS weekend,
            current_date AS request_date
        FROM (FROM trips_jan UNION ALL BY NAME FROM trips_feb)
    )
)
SELECT column_name,
    row_number() OVER (ORDER BY jan.place, feb.place, combined.place)::INT AS position,
    jan.kind.replace('varchar', 'string').replace('timestamp', 'timestamp_ntz') AS jan_type,
    feb.kind.replace('varchar', 'string').replace('timestamp', 'timestamp_ntz') AS feb_type,
    combined.kind.replace('varchar', 'string').replace('timestamp', 'timestamp_ntz') AS data_type
FROM (SELECT * REPLACE (replace(kind, 'integer', 'int') AS kind) FROM combined) AS combined
LEFT JOIN (SELECT * REPLACE (replace(kind, 'integer', 'int') AS kind) FROM jan) AS jan
    USING (column_name)
LEFT JOIN (SELECT * REPLACE (replace(kind, 'integer', 'int') AS kind) FROM feb) AS feb
    USING (column_name)
