-- The relation `assigned` joined to the relations `history` and `codes`, with its point rounded.
SELECT * REPLACE (round(latitude::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS latitude,
                  round(longitude::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS longitude)
FROM assigned JOIN history USING (station, obs_day) JOIN codes USING (station)
