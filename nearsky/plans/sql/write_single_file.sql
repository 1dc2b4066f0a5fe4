WITH fields AS $place_report
SELECT * FROM $file_lines
