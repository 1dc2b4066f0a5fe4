SELECT place_name || state_code AS place_key, count(*) AS place_count,
       count(DISTINCT (place_name, state_code)) AS spellings,
       count(DISTINCT (latitude, longitude)) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS points,
       min(place_id) AS first_place_id
FROM places
WHERE place_key IS NOT NULL
GROUP BY place_key
HAVING count(*) > 1
