WITH counts AS (
    SELECT locationid, count(pulocationid) AS trips
    FROM lookup LEFT JOIN trips ON locationid = pulocationid
    GROUP BY ALL
)
SELECT *,
    row_number() OVER busiest::INT AS position,
    trips / nullif(sum(trips) OVER (), 0) AS share,
    sum(trips) OVER busiest / nullif(sum(trips) OVER (), 0) AS cumulative_share
FROM counts
WINDOW busiest AS (ORDER BY trips DESC, locationid)
