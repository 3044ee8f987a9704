SELECT month_of_year, count(*) AS trips FROM trips WHERE month_of_year IS NOT NULL GROUP BY ALL
