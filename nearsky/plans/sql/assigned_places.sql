SELECT p.*, place_name || state_code AS place_key, station, distance, draw, drawn_day AS obs_day
FROM places p JOIN $nearest_station_join USING (place_id) JOIN $assign_random_date USING (place_id)
