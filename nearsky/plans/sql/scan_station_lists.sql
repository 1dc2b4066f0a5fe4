SELECT file_path, line_no, 'stations' AS list_name, station, latitude, longitude, NULL AS code, accepted
FROM $scan_stations
UNION ALL
SELECT file_path, line_no, 'codes', station, NULL, NULL, code, accepted FROM $scan_station_codes
