SELECT request_date, count(*) AS trips FROM trips WHERE request_date IS NOT NULL GROUP BY ALL
