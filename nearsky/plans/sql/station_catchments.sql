SELECT station, count(place_id) AS place_count, count(DISTINCT state_code) AS state_count,
       avg(distance) AS mean_distance, median(distance) AS median_distance, max(distance) AS max_distance
FROM (SELECT DISTINCT station FROM $usable_stations) LEFT JOIN $assigned_places USING (station)
GROUP BY station
