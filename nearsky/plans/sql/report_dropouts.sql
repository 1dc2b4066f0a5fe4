SELECT place_id, n.station, drawn_day, coalesce(o.n, 0) AS records, coalesce(c.n, 0) AS code_rows,
       records * code_rows AS line_count,
       CASE WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_point'
            WHEN n.station IS NULL THEN 'no_station' WHEN records = 0 THEN 'no_record' WHEN code_rows = 0 THEN 'no_code'
            WHEN line_count > 1 THEN 'multiplied' ELSE 'reported' END AS outcome
FROM places JOIN $assign_random_date USING (place_id)
LEFT JOIN $nearest_station_join n USING (place_id)
LEFT JOIN (SELECT station, obs_day, count(*) AS n FROM $labelled_observations GROUP BY ALL) o
       ON o.station = n.station AND obs_day = drawn_day
LEFT JOIN (SELECT station, count(*) AS n FROM station_codes GROUP BY ALL) c ON c.station = n.station
