SELECT trip_miles, count(*) AS trips FROM trips WHERE NOT isnan(trip_miles) GROUP BY ALL
