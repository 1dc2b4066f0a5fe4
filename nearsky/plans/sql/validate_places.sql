WITH copies AS (
    SELECT *, min(place_id) OVER (PARTITION BY place_name, state_code, latitude, longitude) AS first_id FROM places
)
SELECT place_id,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'no_point'
            WHEN abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90 THEN 'swapped'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN coalesce(place_name, '') = '' OR coalesce(state_code, '') = '' THEN 'no_key'
            WHEN first_id < place_id THEN 'repeat'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'repeat' THEN first_id END AS repeat_of
FROM copies
