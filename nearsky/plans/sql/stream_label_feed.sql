SELECT message_id, station, obs_day, conditions, temperature, pressure, humidity,
       (timezone('UTC', received_at)::DATE - obs_day)::INTEGER AS days_late
FROM $labelled_messages
