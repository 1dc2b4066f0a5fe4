SELECT place_id, record_id, station, code, latitude, longitude, obs_day, conditions, temperature, pressure, humidity
FROM $full_report_rows
