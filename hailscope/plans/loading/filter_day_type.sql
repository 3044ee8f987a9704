SELECT * EXCLUDE (source_file)
FROM file_rows
WHERE dayname(request_datetime) IN ('Saturday', 'Sunday')
