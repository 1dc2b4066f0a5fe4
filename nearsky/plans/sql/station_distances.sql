-- The least distance between every two different station names.
WITH origins AS (SELECT station AS origin, latitude, longitude FROM stations), sites AS (SELECT * FROM stations)
SELECT origin, station AS other, min(distance) AS distance
FROM $origin_site_distances
WHERE origin <> station
GROUP BY ALL
