SELECT place_id, place_name, state_code, latitude, longitude, count(*) OVER (PARTITION BY state_code) AS state_places
FROM places
QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY md5('42|sample|' || place_id), place_id)
        <= (state_places + 9) // 10
