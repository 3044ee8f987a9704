SELECT pulocationid,
    count(*) AS raw_trips,
    count(*) FILTER (c1) AS c1_trips,
    count(*) FILTER (c2) AS c2_trips,
    count(*) FILTER (c3) AS c3_trips,
    (raw_trips - c3_trips) / raw_trips AS removed_share,
    rank() OVER (ORDER BY raw_trips DESC)::INT AS raw_rank,
    rank() OVER (ORDER BY c3_trips DESC)::INT AS clean_rank
FROM trips
WHERE pulocationid IS NOT NULL
GROUP BY pulocationid
