WITH readings AS (
    SELECT place_id, obs_day, record_id, distance, 1 / pow(nullif(distance, 0), 2) AS weight,
           unnest([1, 2, 3]) AS kind, unnest([mid_temp, pressure_9am, humidity_9am]) AS v
    FROM $rank_stations
    JOIN (SELECT place_id, drawn_day AS obs_day FROM $assign_random_date) USING (place_id)
    LEFT JOIN $daily_records USING (station, obs_day)
), blends AS (
    SELECT place_id, obs_day, kind, count(record_id)::INTEGER AS stations_used,
           coalesce(avg(v) FILTER (distance = 0), sum(weight * v) / sum(weight) FILTER (v IS NOT NULL)) AS blend
    FROM readings GROUP BY ALL
)
SELECT place_id, obs_day, stations_used, coalesce(max(blend) FILTER (kind = 1), 20) AS temperature,
       coalesce(max(blend) FILTER (kind = 2), 1001) AS pressure, coalesce(max(blend) FILTER (kind = 3), 55) AS humidity
FROM blends
GROUP BY ALL
