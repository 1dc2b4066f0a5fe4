SELECT miles, count(*) AS place_count FROM $nearest_station_join GROUP BY miles
