SELECT * EXCLUDE (source_file) FROM file_rows
