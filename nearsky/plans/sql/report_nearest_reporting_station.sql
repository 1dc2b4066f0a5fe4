SELECT place_id, obs_day, station, distance, conditions, temperature, pressure, humidity
FROM $place_station_distances
JOIN (SELECT place_id, drawn_day AS obs_day FROM $assign_random_date) USING (place_id)
JOIN $daily_records USING (station, obs_day)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance, station) = 1
