-- The report of the places in the relation `drawn`.
WITH assigned AS (
    SELECT * FROM $assigned_places WHERE place_id IN (SELECT place_id FROM drawn)
    QUALIFY place_key IS NULL OR row_number() OVER (PARTITION BY place_key ORDER BY distance, place_id) = 1
), history AS $labelled_observations, codes AS (SELECT * FROM station_codes), typed_rows AS $borrowed_rows
SELECT code, latitude || ',' || longitude AS lat_lon, local_time, conditions, temperature, pressure, humidity
FROM $printed_rows
