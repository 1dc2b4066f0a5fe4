WITH origins AS (SELECT place_key, latitude, longitude FROM $scan_places WHERE accepted),
sites AS $scan_stations,
assigned AS (
    SELECT *, DATE '2016-01-01'
        + floor(1000 * (('0x' || left(md5('42|date|' || place_key), 8))::BIGINT / 4294967296e0))::INTEGER % 365 AS obs_day
    FROM $origin_site_distances
    QUALIFY row_number() OVER (PARTITION BY place_key ORDER BY distance, latitude, longitude, station) = 1
),
history AS $labelled_lines,
codes AS (SELECT station, code FROM $scan_station_codes),
typed_rows AS $borrowed_rows
SELECT place_key, code, latitude || ',' || longitude AS lat_lon, local_time, conditions, temperature, pressure, humidity
FROM $printed_rows
