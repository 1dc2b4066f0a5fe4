WITH fields AS $project_report
SELECT * FROM $file_lines
