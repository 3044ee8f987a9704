SELECT count(*) AS days, avg(n) AS mean_trips, stddev_samp(n) AS std_trips, min(n) AS min_trips,
    quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
    max(n) AS max_trips
FROM (SELECT count(*) AS n FROM trips WHERE request_date IS NOT NULL GROUP BY request_date)
