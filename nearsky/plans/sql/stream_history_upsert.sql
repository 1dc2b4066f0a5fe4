SELECT station, obs_day, message_id, received_at, min_temp, max_temp, rainfall, sunshine, wind_gust_speed,
       humidity_9am, pressure_9am, rain_today
FROM $newest_messages
