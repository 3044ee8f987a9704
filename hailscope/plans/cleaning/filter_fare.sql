SELECT * EXCLUDE (source_file)
FROM file_rows
WHERE base_passenger_fare > 0 AND base_passenger_fare < 150 AND NOT isnan(base_passenger_fare)
