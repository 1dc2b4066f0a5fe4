SELECT place_id, message_id, station, obs_day, conditions, temperature, pressure, humidity
FROM $assigned_places JOIN $labelled_messages USING (station, obs_day)
