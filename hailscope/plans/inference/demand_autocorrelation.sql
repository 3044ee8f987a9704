WITH centred AS (
    SELECT locationid, list(deviation ORDER BY hour_start) AS d
    FROM (SELECT *, trips - avg(trips) OVER (PARTITION BY locationid) AS deviation FROM hourly)
    GROUP BY locationid
    HAVING min(trips) < max(trips)
),
lags AS (
    SELECT locationid, k::INT AS lag_hours,
        list_dot_product(d[:1440 - k], d[k + 1:]) / list_dot_product(d, d) AS acf
    FROM (SELECT *, unnest(range(1, 169)) AS k FROM centred)
)
SELECT *,
    1.96 * sqrt((1 + 2 * (sum(acf * acf) OVER so_far - acf * acf)) / 1440) AS band,
    abs(acf) > band AS significant
FROM lags
WINDOW so_far AS (PARTITION BY locationid ORDER BY lag_hours)
