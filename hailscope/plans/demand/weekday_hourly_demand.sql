SELECT hour_of_day, count(*) AS trips FROM trips WHERE day_index < 5 GROUP BY ALL
