WITH profiled AS (
    SELECT * EXCLUDE (
        source_file, day_index, year_month, month_of_year, trip_duration, hour_start, c1, c2, c3,
        outcome
    )
    FROM trips
),
flags AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
    FROM profiled
),
counts AS (
    SELECT coalesce(count_if(COLUMNS(*)), 0)::BIGINT FROM flags
)
SELECT *, (SELECT count(*) FROM trips) AS total_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing)
