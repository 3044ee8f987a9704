-- A value exceeds the quantile exactly if its first sorted position exceeds (n - 1) * p.
SELECT pulocationid, measure, request_datetime, value,
    quantile_cont(value, 0.99::DOUBLE) OVER own AS zone_limit
FROM measure_values
WHERE pulocationid IS NOT NULL AND isfinite(value)
WINDOW own AS (PARTITION BY pulocationid, measure)
QUALIFY (rank() OVER (own ORDER BY value) - 1) * 100 > (count(*) OVER own - 1) * 99
