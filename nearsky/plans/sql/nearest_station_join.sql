SELECT place_id, station, station_latitude, station_longitude, distance, floor(distance)::INTEGER AS miles
FROM $place_station_distances
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance, station, station_latitude, station_longitude) = 1
