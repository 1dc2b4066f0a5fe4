WITH points AS (
    SELECT DISTINCT edition, station, latitude,
           CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END AS longitude
    FROM (SELECT 'old' AS edition, * FROM stations UNION ALL SELECT 'new', * FROM stations_revised)
    WHERE station IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
earlier AS (SELECT station, latitude, longitude FROM points WHERE edition = 'old'),
later AS (SELECT station, latitude, longitude FROM points WHERE edition = 'new'),
origins AS (SELECT station AS origin, latitude, longitude FROM (FROM earlier EXCEPT FROM later)),
sites AS (FROM later EXCEPT FROM earlier),
moves AS (FROM $origin_site_distances WHERE origin = station QUALIFY count(*) OVER (PARTITION BY station) = 1)
SELECT station, 'moved' AS change_kind, latitude AS old_latitude, longitude AS old_longitude,
       station_latitude AS new_latitude, station_longitude AS new_longitude, distance AS miles_moved
FROM moves
UNION ALL
SELECT origin, if(origin IN (SELECT station FROM later), 'point_removed', 'closed'), latitude, longitude, NULL, NULL, NULL
FROM origins ANTI JOIN moves USING (origin)
UNION ALL
SELECT station, if(station IN (SELECT station FROM earlier), 'point_added', 'opened'), NULL, NULL, latitude, longitude, NULL
FROM sites ANTI JOIN moves USING (station)
