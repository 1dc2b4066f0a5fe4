WITH origins AS (SELECT place_id, latitude, longitude FROM places), sites AS (SELECT * FROM stations)
SELECT * FROM $origin_site_distances
