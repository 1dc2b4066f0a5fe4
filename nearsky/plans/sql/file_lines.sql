-- The relation `fields` as the lines of a report file.
SELECT concat_ws('|',
           CASE WHEN regexp_matches(code, '[|"]') THEN '"' || replace(code, '"', '""') || '"' ELSE coalesce(code, '') END,
           lat_lon, local_time, conditions, temperature, pressure, humidity) AS report_line
FROM fields
