SELECT place_id, record_id, r.station, obs_day, r.min_temp, r.max_temp, r.rainfall, r.sunshine, r.wind_gust_speed,
       r.humidity_9am, r.pressure_9am, r.rain_today
FROM $assigned_places JOIN $labelled_observations USING (station, obs_day) JOIN observations r USING (record_id)
