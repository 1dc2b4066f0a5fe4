-- The later lines of every file, with each known column found by its header name.
WITH bound AS (
    SELECT b.file_path, b.line_no,
           [b.fields[list_position([lower(f) FOR f IN h.fields], name)]
            FOR name IN ['date', 'location', 'mintemp', 'maxtemp', 'rainfall', 'sunshine', 'windgustspeed',
                         'humidity9am', 'pressure9am', 'raintoday', 'city', 'latitude', 'longitude',
                         'location_name', 'iata_icao_code']] AS v,
           b.fields
    FROM $split_lines b LEFT JOIN (SELECT * FROM $split_lines WHERE line_no = 1) h USING (file_path)
    WHERE b.line_no > 1
)
SELECT file_path, line_no, fields, v[1] AS obs_date, v[2] AS station, v[3] AS min_temp, v[4] AS max_temp,
       v[5] AS rainfall, v[6] AS sunshine, v[7] AS wind_gust_speed, v[8] AS humidity_9am, v[9] AS pressure_9am,
       v[10] AS rain_today, v[11] AS city, v[14] AS location_name, v[15] AS code,
       [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
        FOR t IN CASE WHEN file_path LIKE 'places/%' THEN fields[3:4] ELSE v[12:13] END] AS point,
       coalesce(point[1] BETWEEN -90 AND 90 AND point[2] BETWEEN -180 AND 180, false) AS valid
FROM bound
