SELECT * EXCLUDE (source_file) FROM file_rows WHERE floor(trip_time / 60) <= 180
