SELECT place_id, rounded_latitude || ',' || rounded_longitude AS lat_lon FROM $round_values
