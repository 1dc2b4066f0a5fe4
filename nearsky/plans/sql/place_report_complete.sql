WITH codes AS (SELECT station, min(code) AS code FROM station_codes WHERE code <> '' GROUP BY station),
history AS $daily_records,
drawn AS (SELECT place_id, drawn_day FROM $assign_random_date),
closest AS (
    SELECT station, drawn_day, arg_min(obs_day, 2 * abs(obs_day - drawn_day) + (obs_day > drawn_day)::INTEGER) AS obs_day
    FROM history JOIN codes USING (station), (SELECT DISTINCT drawn_day FROM drawn)
    GROUP BY ALL
),
assigned AS (
    SELECT place_id, latitude, longitude, station, obs_day
    FROM $place_station_distances
    JOIN drawn USING (place_id) JOIN closest USING (station, drawn_day)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY obs_day <> drawn_day, distance, station) = 1
),
typed_rows AS $borrowed_rows
SELECT place_id, code, latitude || ',' || longitude AS lat_lon, local_time, conditions, temperature, pressure, humidity
FROM $printed_rows
