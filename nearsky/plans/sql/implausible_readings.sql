WITH ranges(measure, low, high) AS (
    VALUES ('min_temp', -90, 60), ('max_temp', -90, 60), ('rainfall', 0, 2000), ('sunshine', 0, 24),
           ('wind_gust_speed', 0, 500), ('humidity_9am', 0, 100), ('pressure_9am', 850, 1100)
)
SELECT record_id, measure AS check_name, station, obs_day, reading
FROM $measure_values JOIN ranges USING (measure)
WHERE reading NOT BETWEEN low AND high
UNION ALL
SELECT record_id, 'min_above_max', station, obs_day, min_temp FROM $labelled_observations WHERE min_temp > max_temp
