SELECT year_month, count(*) AS trips FROM trips WHERE year_month IS NOT NULL GROUP BY ALL
