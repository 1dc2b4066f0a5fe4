WITH drawn AS (SELECT place_id FROM places ORDER BY md5('42|sample|' || place_id), place_id LIMIT 200)
SELECT concat_ws('|', coalesce(code, ''), lat_lon, local_time, conditions, temperature, pressure, humidity)
           AS report_line
FROM $sampled_report_fields
