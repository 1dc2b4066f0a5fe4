SELECT record_id, station, obs_day, min_temp, max_temp, rainfall, sunshine, wind_gust_speed, humidity_9am,
       pressure_9am, rain_today, station IS NOT NULL AND obs_day IS NOT NULL AS accepted
FROM $labelled_observations
