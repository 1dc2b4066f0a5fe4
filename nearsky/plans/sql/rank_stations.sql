SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance, station)::INTEGER AS station_rank,
       station, distance
FROM (SELECT place_id, station, min(distance) AS distance FROM $place_station_distances GROUP BY ALL)
QUALIFY station_rank <= 3
