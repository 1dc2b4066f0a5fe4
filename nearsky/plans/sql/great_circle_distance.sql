SELECT place_id, station, latitude AS place_latitude, longitude AS place_longitude, station_latitude,
       station_longitude, distance
FROM places JOIN $nearest_station_join USING (place_id)
