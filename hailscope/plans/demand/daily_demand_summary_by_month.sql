SELECT month_of_year,
    count(n) AS days, avg(n) AS mean_trips, stddev_samp(n) AS std_trips, min(n) AS min_trips,
    quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
    max(n) AS max_trips
FROM (VALUES (1), (2)) AS months(month_of_year)
LEFT JOIN (SELECT month_of_year, request_date, count(*) AS n FROM trips GROUP BY ALL)
    USING (month_of_year)
GROUP BY month_of_year
