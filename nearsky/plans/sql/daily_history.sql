SELECT station, obs_day, record_id, min_temp, max_temp, rainfall, sunshine, wind_gust_speed, humidity_9am,
       pressure_9am, rain_today, conditions, mid_temp, records
FROM $daily_records
