SELECT * EXCLUDE (source_file) FROM file_rows WHERE month(request_datetime) = 1
