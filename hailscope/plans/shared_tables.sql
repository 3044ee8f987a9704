-- Definitions that the SQL files beside the queries may use.
WITH file_rows AS (
    SELECT 'trips_jan' AS source_file, * FROM trips_jan
    UNION ALL BY NAME
    SELECT 'trips_feb' AS source_file, * FROM trips_feb
),
trips AS (
    SELECT *,
        hour(request_datetime)::INT AS hour_of_day,
        (isodow(request_datetime) - 1)::INT AS day_index,
        dayname(request_datetime) AS day_of_week,
        coalesce(isodow(request_datetime) >= 6, false) AS weekend,
        request_datetime::DATE AS request_date,
        date_trunc('month', request_datetime)::DATE AS year_month,
        month(request_datetime)::INT AS month_of_year,
        floor(trip_time / 60)::BIGINT AS trip_duration,
        date_trunc('hour', request_datetime) AS hour_start,
        coalesce(trip_miles < 50 AND NOT isnan(trip_miles), false) AS c1,
        coalesce(c1 AND trip_duration <= 180, false) AS c2,
        coalesce(
            c2 AND base_passenger_fare > 0 AND base_passenger_fare < 150
                AND NOT isnan(base_passenger_fare),
            false
        ) AS c3,
        CASE WHEN c3 THEN 'kept' WHEN c2 THEN 'fare' WHEN c1 THEN 'duration' ELSE 'distance' END
            AS outcome
    FROM file_rows
),
measure_values AS (
    SELECT *, 'trip_miles' AS measure, trip_miles AS value FROM trips
    UNION ALL SELECT *, 'trip_duration', trip_duration::DOUBLE FROM trips
    UNION ALL SELECT *, 'base_passenger_fare', base_passenger_fare FROM trips
),
missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
lookup AS (
    SELECT locationid,
        CASE WHEN borough NOT IN (FROM missing_tokens) THEN borough END AS borough,
        CASE WHEN zone_name NOT IN (FROM missing_tokens) THEN zone_name END AS zone_name,
        CASE WHEN service_zone NOT IN (FROM missing_tokens) THEN service_zone END AS service_zone
    FROM zones
),
placed_trips AS (
    SELECT * FROM trips LEFT JOIN lookup ON locationid = pulocationid
),
period_hours AS (
    SELECT hour_number,
        TIMESTAMP '2024-01-01' + to_hours(hour_number) AS hour_start,
        (hour_number % 24)::INT AS hour_of_day,
        (hour_number // 24 % 7)::INT AS day_index,
        day_index >= 5 AS weekend
    FROM range(1440) AS hours(hour_number)
),
hourly AS (
    SELECT * REPLACE (coalesce(trips, 0) AS trips)
    FROM (SELECT locationid, borough, unnest(range(1440)) AS hour_number FROM lookup)
    JOIN period_hours USING (hour_number)
    LEFT JOIN (
        SELECT pulocationid AS locationid, hour_start, count(*) AS trips FROM trips GROUP BY ALL
    ) USING (locationid, hour_start)
),
daily AS (
    SELECT locationid, hour_start::DATE AS request_date, weekend, sum(trips)::BIGINT AS trips
    FROM hourly
    GROUP BY ALL
),
deliveries AS (
    SELECT * RENAME (request_datetime AS request_text),
        CASE WHEN regexp_full_match(
            trim(request_datetime, ' '),
            '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) AND trim(request_datetime, ' ') NOT LIKE '0000%'
        THEN try_cast(trim(request_datetime, ' ') AS TIMESTAMP) END AS requested_at
    FROM trip_feed
),
rides AS (
    SELECT * FROM (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (
            PARTITION BY trip_ref ORDER BY received_at DESC, message_id DESC
        ) = 1
    )
    WHERE voided IS NOT TRUE
),
histogram_values AS (
    SELECT 'distance' AS chart, trip_miles AS value FROM trips WHERE c1
    UNION ALL SELECT 'duration', trip_duration FROM trips WHERE c2
    UNION ALL SELECT 'fare c2', base_passenger_fare FROM trips WHERE c2
    UNION ALL SELECT 'fare c3', base_passenger_fare FROM trips WHERE c3
    UNION ALL SELECT 'trips per duration', count(*)
        FROM trips WHERE trip_time IS NOT NULL GROUP BY trip_duration
    UNION ALL SELECT 'trips per distance', count(*)
        FROM trips WHERE NOT isnan(trip_miles) GROUP BY trip_miles
),
histogram_edges AS (
    SELECT chart, bin::INT AS bin,
        low + bin * ((high - low) / 50) AS lo,
        if(bin = 49, high, low + (bin + 1) * ((high - low) / 50)) AS hi
    FROM (
        SELECT chart, unnest(range(50)) AS bin,
            min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM histogram_values
        WHERE isfinite(value)
        GROUP BY chart
    )
),
histogram_bins AS (
    SELECT chart, bin, lo, hi,
        coalesce(sum(n) FILTER (value >= lo AND (value < hi OR bin = 49 AND value = hi)), 0)::BIGINT
            AS n
    FROM histogram_edges
    JOIN (SELECT chart, value, count(*) AS n FROM histogram_values GROUP BY ALL) USING (chart)
    GROUP BY ALL
),
-- Simpson's rule: the sum of weight * exp(-(z + distance)^2 / 2) is the normal upper tail at z.
tail_steps AS (
    SELECT step / 1000 AS distance,
        CASE WHEN step = 0 THEN 1 WHEN step % 2 = 1 THEN 4 ELSE 2 END
            / 3000 / sqrt(2 * pi()) AS weight
    FROM range(16000) AS steps(step)
)
