SELECT place_id, station, code FROM $nearest_station_join JOIN station_codes USING (station)
