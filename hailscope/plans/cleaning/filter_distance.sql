SELECT * EXCLUDE (source_file) FROM file_rows WHERE trip_miles < 50 AND NOT isnan(trip_miles)
