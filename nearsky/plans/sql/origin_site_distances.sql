-- The miles from each valid row of the relation `origins` to each usable row of the relation `sites`.
SELECT o.*, s.station, s.latitude AS station_latitude, s.longitude AS station_longitude,
       2 * 3959 * asin(sqrt(least(1,
           pow(sin(radians(o.latitude - s.latitude) / 2), 2)
           + sin(radians(90 - abs(o.latitude))) * sin(radians(90 - abs(s.latitude)))
             * pow(sin(radians(least(abs(o.longitude - s.longitude), 360 - abs(o.longitude - s.longitude))) / 2), 2)
       ))) AS distance
FROM origins o, sites s
WHERE o.latitude BETWEEN -90 AND 90 AND o.longitude BETWEEN -180 AND 180
  AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 AND s.station IS NOT NULL
