SELECT file_path, line_no, location_name AS station, code, location_name IS NOT NULL AS accepted
FROM $bound_lines
WHERE file_path LIKE 'codes/%'
