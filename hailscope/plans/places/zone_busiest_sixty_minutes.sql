WITH spans AS (
    SELECT pulocationid, request_datetime AS span_start,
        count(*) OVER (
            PARTITION BY pulocationid ORDER BY epoch_us(request_datetime)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS trips
    FROM trips
    WHERE pulocationid IS NOT NULL AND request_datetime IS NOT NULL
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY trips DESC, span_start) = 1
