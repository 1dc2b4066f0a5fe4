SELECT place_id, place_name, state_code, place_name || state_code AS place_key, latitude, longitude FROM places
