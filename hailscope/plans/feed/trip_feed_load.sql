SELECT DISTINCT message_id, trip_ref,
    CASE WHEN coalesce(trim(request_text, ' '), '') = '' THEN 'missing'
        WHEN requested_at IS NULL THEN 'malformed'
        ELSE 'ok' END AS status,
    requested_at AS request_datetime
FROM deliveries
