WITH raw AS (SELECT * EXCLUDE (code) FROM $bound_lines WHERE file_path LIKE 'observations/%')
SELECT * FROM $labelled_raw
