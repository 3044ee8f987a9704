SELECT locationid, request_date, trips, usual_trips, spread, (trips - usual_trips) / spread AS score
FROM daily
JOIN (
    SELECT locationid, weekend,
        median(trips::DOUBLE) AS usual_trips, greatest(mad(trips::DOUBLE), 1) AS spread
    FROM daily
    GROUP BY ALL
) USING (locationid, weekend)
WHERE abs(score) > 4
