WITH counts AS (
    SELECT pulocationid, measure, value,
        count(*) FILTER (year_month = '2024-01-01') AS jan,
        count(*) FILTER (year_month = '2024-02-01') AS feb
    FROM measure_values
    WHERE c3 AND pulocationid IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *,
        sum(jan) OVER (own ORDER BY value) / sum(jan) OVER own AS jan_share,
        sum(feb) OVER (own ORDER BY value) / sum(feb) OVER own AS feb_share
    FROM counts
    WINDOW own AS (PARTITION BY pulocationid, measure)
)
SELECT pulocationid, measure,
    sum(jan)::BIGINT AS jan_trips,
    sum(feb)::BIGINT AS feb_trips,
    max(abs(jan_share - feb_share)) AS ks_statistic
FROM shares
GROUP BY ALL
HAVING jan_trips > 0 AND feb_trips > 0
