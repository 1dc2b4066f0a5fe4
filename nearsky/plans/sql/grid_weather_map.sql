WITH one_day AS (SELECT * FROM $daily_records WHERE obs_day = DATE '2016-01-01'),
origins AS (
    SELECT *, lat_tenths / 10 AS latitude, lon_tenths / 10 AS longitude
    FROM (SELECT range::INTEGER AS lat_tenths, unnest(range(1130, 1541))::INTEGER AS lon_tenths FROM range(-440, -99))
),
sites AS (SELECT * FROM stations WHERE station IN (SELECT station FROM one_day)),
nearest AS (
    SELECT lat_tenths, lon_tenths, min({'distance': distance, 'station': station}) AS best
    FROM $origin_site_distances GROUP BY ALL
)
SELECT lat_tenths, lon_tenths, station, best.distance AS distance, conditions, temperature, pressure, humidity
FROM nearest JOIN one_day ON station = best.station
