SELECT hour_of_day, count(*) AS trips FROM trips WHERE hour_of_day IS NOT NULL GROUP BY ALL
