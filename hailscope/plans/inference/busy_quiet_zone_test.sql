WITH tiers AS (
    SELECT locationid, count(*) FILTER (year_month = '2024-02-01') AS feb_trips,
        row_number() OVER (ORDER BY count(*) FILTER (year_month = '2024-01-01') DESC, locationid)
            AS position,
        position <= count(*) OVER () // 4 AS busy,
        position > count(*) OVER () - count(*) OVER () // 4 AS quiet
    FROM lookup LEFT JOIN trips ON locationid = pulocationid
    GROUP BY locationid
    QUALIFY busy OR quiet
),
observations AS (
    SELECT 'trips' AS measure, feb_trips::DOUBLE AS value, busy, quiet FROM tiers
    UNION ALL
    SELECT measure, value, busy, quiet
    FROM measure_values JOIN tiers ON locationid = pulocationid
    WHERE c3 AND year_month = '2024-02-01' AND isfinite(value)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY measure, value) AS tied,
        rank() OVER (PARTITION BY measure ORDER BY value) + (tied - 1) / 2 AS mid_rank
    FROM observations
)
SELECT measure,
    count(*) FILTER (busy) AS busy_n,
    count(*) FILTER (quiet) AS quiet_n,
    avg(value) FILTER (busy) AS busy_mean,
    avg(value) FILTER (quiet) AS quiet_mean,
    (busy_mean - quiet_mean) / nullif(
        sqrt(var_samp(value) FILTER (busy) / busy_n + var_samp(value) FILTER (quiet) / quiet_n), 0
    ) AS welch_t,
    coalesce(sum(mid_rank) FILTER (busy), 0) - busy_n * (busy_n + 1) / 2 AS u_statistic,
    (u_statistic - busy_n * quiet_n / 2) / nullif(sqrt(
        busy_n * quiet_n / 12
        * (count(*) + 1 - sum(tied * tied - 1) / nullif(count(*) * (count(*) - 1), 0))
    ), 0) AS z_score
FROM unnest(['trips', 'trip_miles', 'trip_duration', 'base_passenger_fare']) AS names(measure)
LEFT JOIN ranked USING (measure)
GROUP BY measure
