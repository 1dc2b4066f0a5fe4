-- The relation `typed_rows` with its day and readings as text.
SELECT * EXCLUDE (temperature, pressure, humidity),
       obs_day || 'T00:00:00.000+'
           || ((epoch(obs_day) - epoch(timezone('Australia/Sydney', obs_day::TIMESTAMP))) / 3600)::INTEGER
           || ':00' AS local_time,
       coalesce(mid_temp::VARCHAR, '20') AS temperature,
       regexp_replace(pressure::VARCHAR, '\.0\z', '') AS pressure,
       regexp_replace(humidity::VARCHAR, '\.0\z', '') AS humidity
FROM typed_rows
