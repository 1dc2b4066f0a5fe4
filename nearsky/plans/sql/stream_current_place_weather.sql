WITH latest AS (SELECT * FROM $newest_messages QUALIFY obs_day = max(obs_day) OVER (PARTITION BY station))
SELECT place_id, station, obs_day, message_id, conditions, temperature, pressure, humidity
FROM $nearest_station_join JOIN latest USING (station)
