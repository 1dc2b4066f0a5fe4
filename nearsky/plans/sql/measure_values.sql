-- One row per observation and measure, with its raw text and its number.
SELECT record_id, t.station, t.obs_day,
       unnest(['min_temp', 'max_temp', 'rainfall', 'sunshine', 'wind_gust_speed', 'humidity_9am', 'pressure_9am'])
           AS measure,
       unnest([r.min_temp, r.max_temp, r.rainfall, r.sunshine, r.wind_gust_speed, r.humidity_9am, r.pressure_9am])
           AS raw_text,
       unnest([t.min_temp, t.max_temp, t.rainfall, t.sunshine, t.wind_gust_speed, t.humidity_9am, t.pressure_9am])
           AS reading
FROM observations r JOIN $labelled_observations t USING (record_id)
