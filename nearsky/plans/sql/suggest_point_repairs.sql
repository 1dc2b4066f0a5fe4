WITH origins AS (
    SELECT place_id, distance AS listed_distance, unnest(['latitude_sign', 'longitude_sign', 'swap']) AS repair,
           unnest([-p.latitude, p.latitude, p.longitude]) AS latitude,
           unnest([p.longitude, -p.longitude, p.latitude]) AS longitude
    FROM places p LEFT JOIN $nearest_station_join USING (place_id)
    WHERE distance IS NULL OR distance > 500
), sites AS (SELECT * FROM stations)
SELECT place_id, listed_distance, repair, latitude, longitude, station, distance
FROM $origin_site_distances
WHERE distance <= 500
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance, repair, station) = 1
