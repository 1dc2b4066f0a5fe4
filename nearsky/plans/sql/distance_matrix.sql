WITH origins AS $sample_exact, sites AS (SELECT * FROM stations)
SELECT place_id, latitude AS place_latitude, longitude AS place_longitude, station, station_latitude,
       station_longitude, floor(distance)::INTEGER AS miles
FROM $origin_site_distances
