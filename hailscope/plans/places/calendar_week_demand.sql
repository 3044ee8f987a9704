WITH weeks AS (
    SELECT borough, request_date - day_index AS week_start,
        count(*) AS trips, count(DISTINCT request_date)::INT AS active_days
    FROM placed_trips
    WHERE borough IS NOT NULL AND request_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(previous.trips, 0) AS previous_trips,
    this.trips / previous.trips AS week_ratio
FROM weeks AS this
LEFT JOIN weeks AS previous
    ON previous.borough = this.borough AND previous.week_start = this.week_start - 7
