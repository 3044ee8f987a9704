SELECT * EXCLUDE (source_file) FROM file_rows LEFT JOIN lookup ON locationid = pulocationid
