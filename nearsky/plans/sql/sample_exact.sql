SELECT place_id, place_name || state_code AS place_key, latitude, longitude
FROM places
ORDER BY md5('42|sample|' || place_id), place_id
LIMIT 400
