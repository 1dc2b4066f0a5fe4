SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY distance DESC, place_id)::INTEGER AS remote_rank,
       place_id, place_name, station, distance
FROM $assigned_places
QUALIFY remote_rank <= 10
