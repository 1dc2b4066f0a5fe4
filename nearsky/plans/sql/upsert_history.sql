SELECT station, obs_day, min_temp, max_temp, rainfall, sunshine, wind_gust_speed, humidity_9am, pressure_9am,
       rain_today, message_id, merge_action
FROM $merged_records
