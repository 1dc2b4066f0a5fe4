WITH RECURSIVE gaps AS (
    SELECT 1 AS pick_no, place_id, latitude, longitude, distance AS gap
    FROM $assigned_places
    WHERE latitude BETWEEN -44 AND -10 AND longitude BETWEEN 113 AND 154
    UNION ALL (
        WITH origins AS (SELECT * FROM gaps WHERE pick_no < 10),
        sites AS (SELECT 'pick' AS station, latitude, longitude FROM gaps ORDER BY gap DESC, place_id LIMIT 1)
        SELECT pick_no + 1, place_id, latitude, longitude, least(gap, distance) FROM $origin_site_distances
    )
)
SELECT * FROM gaps WHERE gap > 0
QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY gap DESC, place_id) = 1
