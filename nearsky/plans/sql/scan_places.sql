SELECT file_path, line_no, fields[1] AS place_name, fields[2] AS state_code, fields[1] || fields[2] AS place_key,
       point[1] AS latitude, point[2] AS longitude, place_key IS NOT NULL AND valid AS accepted
FROM $bound_lines
WHERE file_path LIKE 'places/%'
