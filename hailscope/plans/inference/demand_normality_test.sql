WITH normal_scores AS (
    -- The standard normal quantile of (i - 0.375) / 60.25, by Newton's method.
    WITH RECURSIVE guesses(i, step, score) AS (
        SELECT i, 0, 0::DOUBLE FROM range(1, 61) AS positions(i)
        UNION ALL
        SELECT i, step + 1,
            score + (
                (SELECT sum(weight * exp(-pow(score + distance, 2) / 2)) FROM tail_steps)
                - 1 + (i - 0.375) / 60.25
            ) * sqrt(2 * pi()) * exp(score * score / 2)
        FROM guesses
        WHERE step < 8
    )
    SELECT i, score FROM guesses WHERE step = 8
),
statistics AS (
    SELECT locationid,
        pow(sum(trips * CASE i
            WHEN 1 THEN -0.32875638 WHEN 2 THEN -0.25334893
            WHEN 59 THEN 0.25334893 WHEN 60 THEN 0.32875638
            ELSE score / 7.71277835 END), 2) / nullif(var_pop(trips) * 60, 0) AS w_statistic,
        (ln(1 - w_statistic) + 3.99557952) / 0.46393687 AS z
    FROM (SELECT *, row_number() OVER (PARTITION BY locationid ORDER BY trips) AS i FROM daily)
    JOIN normal_scores USING (i)
    GROUP BY locationid
)
SELECT *, p_value < 0.05 AS normal_rejected
FROM (
    SELECT locationid, w_statistic,
        (SELECT sum(weight * exp(-pow(z + distance, 2) / 2)) FROM tail_steps) AS p_value
    FROM statistics
)
