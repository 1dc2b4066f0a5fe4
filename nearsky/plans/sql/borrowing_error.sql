WITH daily AS $daily_records
SELECT n.station, neighbour, distance, count(b.obs_day) AS common_days,
       count(*) FILTER (a.conditions = b.conditions) AS same_conditions,
       avg(abs(a.mid_temp - b.mid_temp)) AS temperature_error,
       avg(abs(a.pressure_9am - b.pressure_9am)) AS pressure_error,
       avg(abs(a.humidity_9am - b.humidity_9am)) AS humidity_error
FROM $station_neighbours n
LEFT JOIN daily a ON a.station = n.station
LEFT JOIN daily b ON b.station = neighbour AND b.obs_day = a.obs_day
WHERE neighbour IS NOT NULL
GROUP BY ALL
