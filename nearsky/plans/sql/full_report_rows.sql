WITH assigned AS $assigned_places, history AS $labelled_observations, codes AS (SELECT * FROM station_codes)
SELECT * FROM $borrowed_rows
