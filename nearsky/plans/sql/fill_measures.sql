SELECT record_id, temperature, pressure, humidity, mid_temp IS NULL AS temperature_filled,
       pressure_9am IS NULL AS pressure_filled, humidity_9am IS NULL AS humidity_filled
FROM $labelled_observations
