SELECT * EXCLUDE (source_file, hour_start, c1, c2, c3, outcome) FROM trips
