SELECT hour_of_day, count(*) AS trips FROM trips WHERE weekend GROUP BY ALL
