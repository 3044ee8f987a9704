-- A value is at most the quantile exactly if its first sorted position is at most (n - 1) * p.
WITH first_cut AS (
    SELECT *, (rank() OVER (ORDER BY trip_miles) - 1) * 1000 <= (count(*) OVER () - 1) * 999 AS kept
    FROM trips
    WHERE isfinite(trip_miles)
),
second_cut AS (
    SELECT * EXCLUDE (kept),
        (rank() OVER (ORDER BY trip_duration) - 1) * 1000 <= (count(*) OVER () - 1) * 999 AS kept
    FROM first_cut
    WHERE first_cut.kept AND trip_duration IS NOT NULL
),
third_cut AS (
    SELECT base_passenger_fare,
        (rank() OVER (ORDER BY base_passenger_fare) - 1) * 1000 <= (count(*) OVER () - 1) * 999
            AND base_passenger_fare > 0 AS kept
    FROM second_cut
    WHERE second_cut.kept AND isfinite(base_passenger_fare)
)
SELECT 1 AS step, 'trip_miles' AS measure, quantile_cont(trip_miles, 0.999::DOUBLE) AS upper_limit,
    (SELECT count(*) FROM trips) AS rows_in, count(*) FILTER (kept) AS rows_kept
FROM first_cut
UNION ALL
SELECT 2, 'trip_duration', quantile_cont(trip_duration::DOUBLE, 0.999::DOUBLE),
    (SELECT count(*) FROM first_cut WHERE kept), count(*) FILTER (kept)
FROM second_cut
UNION ALL
SELECT 3, 'base_passenger_fare', quantile_cont(base_passenger_fare, 0.999::DOUBLE),
    (SELECT count(*) FROM second_cut WHERE kept), count(*) FILTER (kept)
FROM third_cut
