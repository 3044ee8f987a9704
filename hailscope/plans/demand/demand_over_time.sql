WITH labelled AS (
    SELECT
        unnest([
            'date', 'hour', if(weekend, 'weekend_hour', 'weekday_hour'), 'year_month',
            'month_of_year'
        ]) AS grain,
        unnest([
            strftime(hour_start, '%Y-%m-%d'), strftime(hour_start, '%H'),
            strftime(hour_start, '%H'), strftime(hour_start, '%Y-%m'), strftime(hour_start, '%m')
        ]) AS bucket
    FROM trips
    WHERE hour_start IS NOT NULL
)
SELECT grain, bucket,
    row_number() OVER (PARTITION BY grain ORDER BY bucket)::INT AS position,
    count(*) AS trips
FROM labelled
GROUP BY grain, bucket
UNION ALL
SELECT 'day_of_week', dayname(DATE '2024-01-01' + number::INT), number::INT + 1, count(day_index)
FROM range(7) AS days(number)
LEFT JOIN trips ON day_index = number
GROUP BY number
