SELECT nullif(code, '') AS code, latitude, longitude, obs_day,
       ((epoch(obs_day) - epoch(timezone('Australia/Sydney', obs_day::TIMESTAMP))) / 60)::INTEGER AS offset_minutes,
       timezone('Australia/Sydney', obs_day::TIMESTAMP) AS midnight_at,
       conditions, temperature, pressure, humidity, mid_temp IS NULL AS temperature_filled
FROM $full_report_rows
