SELECT station, other AS neighbour, distance
FROM (SELECT DISTINCT station FROM $usable_stations) LEFT JOIN $station_distances ON origin = station
QUALIFY row_number() OVER (PARTITION BY station ORDER BY distance, other) = 1
