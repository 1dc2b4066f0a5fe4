SELECT file_path, line_no, city AS station, point[1] AS latitude, point[2] AS longitude,
       city IS NOT NULL AND valid AS accepted
FROM $bound_lines
WHERE file_path LIKE 'stations/%'
