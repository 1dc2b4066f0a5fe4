WITH typed_rows AS $full_report_rows
SELECT place_id, record_id, code, latitude || ',' || longitude AS lat_lon, local_time, conditions,
       temperature, pressure, humidity
FROM $printed_rows
