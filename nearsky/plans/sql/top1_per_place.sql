WITH ranked AS $rank_stations
SELECT a.place_id, a.station, a.distance, b.station AS runner_up, b.distance - a.distance AS lead_miles
FROM ranked a LEFT JOIN ranked b ON b.place_id = a.place_id AND b.station_rank = 2
WHERE a.station_rank = 1
