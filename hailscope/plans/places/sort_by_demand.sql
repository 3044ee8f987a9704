SELECT borough, count(*) AS trips
FROM placed_trips
WHERE borough IS NOT NULL
GROUP BY borough
ORDER BY count(*) DESC, borough
