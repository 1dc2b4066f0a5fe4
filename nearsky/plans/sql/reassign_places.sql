WITH origins AS (SELECT place_id, latitude, longitude FROM places), sites AS (SELECT * FROM stations_revised),
revised AS (
    SELECT * FROM $origin_site_distances QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance, station) = 1
)
SELECT place_id, o.station AS old_station, n.station AS new_station,
       o.distance AS old_distance, n.distance AS new_distance
FROM $nearest_station_join o FULL JOIN revised n USING (place_id)
WHERE o.station IS DISTINCT FROM n.station
