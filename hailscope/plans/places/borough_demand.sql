SELECT borough, count(*) AS trips, rank() OVER (ORDER BY count(*) DESC)::INT AS demand_rank
FROM placed_trips
WHERE borough IS NOT NULL
GROUP BY borough
ORDER BY demand_rank, borough
