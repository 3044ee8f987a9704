SELECT locationid,
    count(*) FILTER (year_month = '2024-01-01') AS jan_trips,
    count(*) FILTER (year_month = '2024-02-01') AS feb_trips,
    (feb_trips / 29) / (nullif(jan_trips, 0) / 31) AS daily_ratio,
    rank() OVER (ORDER BY jan_trips DESC)::INT AS jan_rank,
    rank() OVER (ORDER BY feb_trips DESC)::INT AS feb_rank
FROM lookup LEFT JOIN trips ON locationid = pulocationid
GROUP BY locationid
