WITH typed_rows AS (SELECT * FROM $labelled_observations JOIN station_codes USING (station) WHERE obs_day IS NOT NULL)
SELECT record_id, code, local_time, conditions, temperature, pressure, humidity FROM $printed_rows
