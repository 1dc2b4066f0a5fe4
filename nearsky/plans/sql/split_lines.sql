-- The non-empty lines of the delivery with their fields, which are null where the quoting is broken.
WITH texts AS (
    SELECT file_path, line_no,
           CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END AS text
    FROM csv_lines
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE left(f, -1) END, '')
                  FOR f IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')] END AS fields
FROM texts
WHERE text <> ''
