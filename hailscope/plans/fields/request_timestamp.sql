SELECT request_text, requested_at AS request_datetime FROM deliveries
