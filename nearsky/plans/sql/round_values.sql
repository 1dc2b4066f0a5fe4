SELECT place_id, latitude, longitude, round(latitude::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS rounded_latitude,
       round(longitude::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS rounded_longitude
FROM places
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
