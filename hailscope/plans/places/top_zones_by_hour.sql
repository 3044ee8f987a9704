SELECT borough, weekend, hour_of_day,
    row_number() OVER (slot ORDER BY count(*) DESC, locationid)::INT AS position,
    locationid,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER slot AS slot_share
FROM placed_trips
WHERE borough IS NOT NULL AND request_datetime IS NOT NULL
GROUP BY borough, weekend, hour_of_day, locationid
WINDOW slot AS (PARTITION BY borough, weekend, hour_of_day)
QUALIFY position <= 3
