WITH samples AS (
    SELECT locationid,
        median(trips) FILTER (weekend) AS weekend_median,
        median(trips) FILTER (NOT weekend) AS weekday_median,
        sum(mid_rank) FILTER (weekend) - 16 * 17 / 2 AS u_statistic,
        704 / 12 * (61 - sum(tied * tied - 1) / 3540) AS variance,
        (u_statistic - 352 - sign(u_statistic - 352) / 2) / sqrt(nullif(variance, 0)) AS z_score
    FROM (
        SELECT *, count(*) OVER (PARTITION BY locationid, trips) AS tied,
            rank() OVER (PARTITION BY locationid ORDER BY trips) + (tied - 1) / 2 AS mid_rank
        FROM daily
    )
    GROUP BY locationid
)
SELECT * EXCLUDE (variance),
    2 * (SELECT sum(weight * exp(-pow(abs(z_score) + distance, 2) / 2)) FROM tail_steps) AS p_value
FROM samples
