SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid)::INT AS position,
    pulocationid, borough, zone_name, count(*) AS trips
FROM placed_trips
WHERE pulocationid IS NOT NULL
GROUP BY pulocationid, borough, zone_name
QUALIFY position <= 10
